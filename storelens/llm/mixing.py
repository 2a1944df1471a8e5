"""Mixing documents to target weights when their domains are only known softly.

A classifier learns domains from a labelled table and gives every document a
probability for each. Projected-gradient least squares then finds document
rates, none negative, for which the expected tokens of each domain match the
targets. Documents with the same probabilities share a rate, so the steps run
over a small table of distinct probabilities, whatever the corpus' size.
"""

from __future__ import annotations

from itertools import count

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.session import stored
from storelens.sources.tables import read_table

#: Labelled documents, at most about so many, that the classifier learns from.
TRAINING_ROWS = 20_000
FEATURES = 1 << 15
#: Documents whose probabilities agree to this fraction share a rate; three domains have 20,301 such groups.
GRID = 200
TARGETS = {"clean": 0.94, "poor": 0.05, "toxic": 0.01}


def label_domains(labels: DataFrame) -> DataFrame:
    """``doc_id, domain`` from ``labels(doc_id, quality, toxic)``; rows without either label are left out."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", domain.alias("domain")).where("doc_id is not null and domain is not null")


def domain_chances(docs: DataFrame, domains: DataFrame, names: list[str]) -> DataFrame:
    """``docs`` with ``words`` (a count) and ``chances``: a probability for each of ``names``.

    A domain without labelled documents has probability 0; without any
    labels at all the first domain has probability 1.
    """
    number = F.array_position(F.array(*map(F.lit, names)), F.col("domain")) - 1
    known = domains.select("doc_id", number.cast("double").alias("label")).where("label >= 0").dropDuplicates(["doc_id"])
    part = min(1.0, TRAINING_ROWS / max(known.count(), 1))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(part * 1_000_000))
    # Bounded by TRAINING_ROWS.
    sample = stored(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(known), "doc_id")
                    .drop("doc_id"), "labelled-texts")
    found = sorted(int(r[0]) for r in sample.select("label").distinct().collect())
    texts = docs.withColumn("text_", F.coalesce("text", F.lit("")))
    # Marks count as words, since junk often differs by them.
    words = RegexTokenizer(inputCol="text_", outputCol="words_", pattern=r"\p{L}+|\p{Punct}", gaps=False)
    if len(found) < 2:
        one = found[0] if found else 0
        return words.transform(texts).withColumns({
            "words": F.size("words_"), "chances": F.array(*[F.lit(float(i == one)) for i in range(len(names))])}).drop("text_", "words_")
    counts = HashingTF(inputCol="words_", outputCol="features_", numFeatures=FEATURES, binary=True)
    # Classes are numbered without gaps for the fit.
    sample = sample.withColumnRenamed("text", "text_").withColumn(
        "label", (F.array_position(F.array(*map(F.lit, found)), F.col("label").cast("int")) - 1).cast("double"))
    fit = LogisticRegression(featuresCol="features_", predictionCol="guess_", rawPredictionCol="raw_", probabilityCol="chance_",
                             family="multinomial", maxIter=25, regParam=0.001, elasticNetParam=0.9)
    model = Pipeline(stages=[words, counts, fit]).fit(sample)
    chance = vector_to_array("chance_")
    return model.transform(texts).withColumns({
        "words": F.size("words_"),
        "chances": F.array(*[chance[found.index(i)] if i in found else F.lit(0.0) for i in range(len(names))]),
    }).drop("text_", "words_", "features_", "raw_", "chance_", "guess_")


def _dot(a: Column, weights: list[float]) -> Column:
    return sum((a[i] * float(w) for i, w in enumerate(weights)), F.lit(0.0))


def fit_rates(mixtures: DataFrame, targets: list[float], most: float) -> DataFrame:
    """``mixtures(chances, tokens)`` with a ``rate``, at least 0, for each row.

    ``targets`` are shares of a total in which the domain with the largest
    target keeps its tokens; one too scarce even at ``most`` stays below its
    share and takes nothing from the others. From a rate of 1, each step moves
    every rate against the gap of the domains it belongs to, and back into 0 to
    ``most``, until the gaps close or stay as they are.
    """
    names = range(len(targets))
    mass = mixtures.agg(*[F.coalesce(F.sum(F.col("chances")[i] * F.col("tokens")), F.lit(0.0)) for i in names]).first()
    share = sum(targets) or 1.0
    total = max(((t, m / (t / share)) for m, t in zip(mass, targets) if t > 0 and m > 0), default=(0, 0.0))[1]
    rates = stored(mixtures.withColumn("rate", F.lit(1.0)), "mixing-rates")
    last = None
    for step in count():
        now = rates.agg(*[F.coalesce(F.sum(F.col("chances")[i] * F.col("tokens") * F.col("rate")), F.lit(0.0)) for i in names]).first()
        gaps = [(a - total * t / share) / m if m else 0.0 for a, t, m in zip(now, targets, mass)]
        if max(map(abs, gaps)) < 1e-3 or last and max(abs(a - b) for a, b in zip(gaps, last)) < 1e-5:
            break
        last = gaps
        rates = rates.withColumn("rate", F.greatest(
            F.lit(0.0), F.least(F.lit(float(most)), F.col("rate") - _dot(F.col("chances"), gaps))))
        if step % 5 == 4:
            rates = stored(rates, "mixing-rates")
    return rates


def mixing_rates(docs: DataFrame, domains: DataFrame, targets: dict[str, float] = TARGETS,
                 most: float = 4.0) -> DataFrame:
    """``doc_id, text_hash, words, chances, rate`` for each row of ``docs(doc_id, text, ...)``.

    ``domains(doc_id, domain)`` labels some documents; ``targets`` has each
    domain's share of all tokens; no rate exceeds ``most``. Null and empty
    texts have no tokens and get the rate of their chances.
    """
    names = list(targets)
    found = domain_chances(docs.select("doc_id", "text"), domains, names)
    key = F.concat_ws(" ", F.transform("chances", lambda p: F.round(p * GRID).cast("string")))
    found = stored(found.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), "words", "chances",
                                key.alias("mixture")), "domain-chances")
    # The exact expected tokens of a group, however its key was rounded.
    expected = [F.sum(F.col("chances")[i] * F.col("words")) / F.greatest(F.sum("words"), F.lit(1)) for i in range(len(names))]
    mixtures = found.groupBy("mixture").agg(F.array(*expected).alias("chances"), F.sum("words").cast("double").alias("tokens"))
    rates = fit_rates(mixtures, [targets[n] for n in names], most).select("mixture", "rate")
    # GRID bounds the number of mixtures.
    return found.join(F.broadcast(rates), "mixture").drop("mixture")


def _cut(rows: DataFrame, amount: float) -> int:
    """The ``key`` below which ``rows(key, mass)`` hold ``amount`` at most, found 16 of its 48 bits at a time."""
    low = 0
    for shift in (32, 16, 0):
        end = low + (1 << shift + 16)
        sums = rows.where(F.col("key").between(low, end - 1)).groupBy(F.shiftright("key", shift).alias("part")).agg(
            F.sum("mass").alias("mass"))
        for r in sums.orderBy("part").collect():
            if r["mass"] > amount:
                low = r["part"] << shift
                break
            amount -= r["mass"]
        else:
            return end
    return low


def whole_times(docs: DataFrame, domains: DataFrame, targets: dict[str, float], most: float) -> DataFrame:
    """``doc_id, text_hash, times`` for each row of ``docs``: how often to take it, without chance.

    The fitted rates say how much of each domain to take. Where that isn't a
    whole number of times, the documents that most probably belong to the
    domain are the first to be taken once less, until the domain is within its
    amount; equally probable ones share their fate. Documents of the domain
    with the largest target are taken once.
    """
    names = list(targets)
    own = F.array_position("chances", F.array_max("chances")).cast("int") - 1
    found = mixing_rates(docs, domains, targets, most).withColumn("own", own)
    mass = [F.col("chances")[i] * F.col("words") for i in range(len(names))]
    sums = found.agg(*[F.coalesce(F.sum(F.when(F.col("own") == i, m * rate)), F.lit(0.0))
                       for rate in (F.lit(1), F.col("rate")) for i, m in enumerate(mass)]).first()
    inside, taken = sums[:len(names)], sums[len(names):]
    main = max(range(len(names)), key=lambda i: targets[names[i]])
    chance = F.element_at("chances", F.col("own") + 1)
    found = found.withColumn("key", F.floor(chance * float((1 << 48) - 1)).cast("long"))
    times = F.lit(1)
    for i in range(len(names)):
        if i == main or not inside[i]:
            continue
        rate = taken[i] / inside[i]
        again = F.lit(int(rate))
        if rate % 1:
            rows = found.where(F.col("own") == i).select("key", mass[i].alias("mass"))
            again += (F.col("key") < _cut(rows, rate % 1 * inside[i])).cast("int")
        times = F.when(F.col("own") == i, again).otherwise(times)
    return found.select("doc_id", "text_hash", times.alias("times"))


def mix(docs: DataFrame, domains: DataFrame, targets: dict[str, float] = TARGETS, most: float = 4.0,
        whole: float = 0.1) -> DataFrame:
    """The rows of ``docs``, each as often as its rate says.

    Rates within ``whole`` of a whole number are taken as that. The fraction
    of other rates is decided by the document's hash, so a rerun takes the
    same ones. With 0.5 no document is taken or left by chance: then
    ``whole_times`` settles each document.
    """
    if whole >= 0.5:
        rates = whole_times(docs, domains, targets, most)
        times = F.col("times")
    else:
        rates = mixing_rates(docs, domains, targets, most)
        draw = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(1_000_000)) / 1_000_000
        near = F.abs(F.col("rate") - F.round("rate")) <= whole
        times = F.when(near, F.round("rate")).otherwise(F.floor(F.col("rate") + draw)).cast("int")
    chosen = rates.select(F.col("doc_id").alias("id_"), F.col("text_hash").alias("hash_"), times.alias("times_"))
    chosen = chosen.where("times_ > 0").dropDuplicates(["id_", "hash_"])
    keyed = docs.select("*", F.xxhash64(F.coalesce("text", F.lit(""))).alias("key_"))
    taken = keyed.join(chosen, keyed["doc_id"].eqNullSafe(chosen["id_"]) & (keyed["key_"] == chosen["hash_"]))
    return taken.withColumn("copy_", F.explode(F.sequence(F.lit(1), F.col("times_")))).select(*docs.columns)


def document_mixing_rates(spark: SparkSession, root: str) -> DataFrame:
    """Sampling rates of all documents: mostly clean text, some poor, none toxic."""
    rates = mixing_rates(read_table(spark, root, "documents"), label_domains(read_table(spark, root, "labels")))
    return rates.select("doc_id", "words", *[F.col("chances")[i].alias(f"chance_{n}") for i, n in enumerate(TARGETS)], "rate")
