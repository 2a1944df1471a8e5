"""Framed Avro bodies of all-string records, as Spark column expressions.

A record whose fields are all strings encodes each field as a zigzag varint
byte length followed by its UTF-8 bytes. A schema-registry frame puts a zero
byte and a four-byte big-endian schema id in front. That is the whole format
for the report's key and value records, so it is written here with built-in
binary and string functions rather than a general Avro library; encoding and
decoding run in the JVM inside whole-stage code generation.

Decoding walks the fields one projection at a time: each step reads the
varint at the current position (at most five bytes), checks the length and
the UTF-8 of the field, and moves the position on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FRAME_BYTES = 5
MAX_VARINT_BYTES = 5


def _byte_hex(value: Column) -> Column:
    return F.lpad(F.hex(value), 2, "0")


def varint_hex(n: Column) -> Column:
    """Hex text of the zigzag varint of a non-negative length ``n``."""
    z = n.cast("bigint") * 2
    pieces = []
    for k in range(MAX_VARINT_BYTES):
        rest = F.shiftright(z, 7 * k)
        more = F.shiftright(z, 7 * (k + 1)) > 0
        byte = F.when(more, (rest % 128) + 128).otherwise(rest % 128)
        piece = _byte_hex(byte)
        pieces.append(piece if k == 0 else F.when(rest > 0, piece).otherwise(F.lit("")))
    return F.concat(*pieces)


def encode_string(text: Column) -> Column:
    """Avro string: varint byte length then UTF-8 bytes. Null encodes as ''."""
    s = F.coalesce(text, F.lit(""))
    return F.concat(F.unhex(varint_hex(F.octet_length(s))), F.encode(s, "UTF-8"))


def frame_header(schema_id: int) -> Column:
    """Zero magic byte and the four-byte big-endian schema id."""
    return F.unhex(F.lit("00" + f"{schema_id & 0xFFFFFFFF:08x}"))


def encode_record(schema_id: int, *fields: Column) -> Column:
    """Framed body of a record whose fields are the given string columns."""
    return F.concat(frame_header(schema_id), *[encode_string(f) for f in fields])


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable."""
    return F.element_at(F.transform(F.array(value), body), 1)


def body_bytes(body: Column) -> Column:
    """The bytes of a binary value as an array of ints 0..255 (one hex pass)."""
    return F.transform(F.regexp_extract_all(F.hex(body), F.lit("(..)"), 1),
                       lambda h: F.conv(h, 16, 10).cast("int"))


def decode_body(body: Column, n_fields: int) -> Column:
    """Judge a framed body of ``n_fields`` strings and split it.

    Returns struct(frame_ok, ok, vals): ``frame_ok`` when the body has at
    least five bytes and a zero first byte; ``ok`` when, after the frame,
    it splits exactly into the fields, each a non-negative length followed
    by that many bytes of valid UTF-8, with nothing left over; ``vals`` the
    raw field bytes read so far.

    The body becomes an int array once and is bound, with its length, to a
    lambda variable; the walk over the fields is one ``aggregate`` whose
    state is (position, still valid, fields so far), so the expression stays
    small however many fields the record has.
    """
    def walk(env):
        bytes_, length = env["b"], env["n"]
        frame_ok = F.coalesce((length >= FRAME_BYTES) & (F.element_at(bytes_, 1) == 0),
                              F.lit(False))

        def step(acc, _):
            pos = acc["pos"]
            b = [F.try_element_at(bytes_, pos + j) for j in range(MAX_VARINT_BYTES)]
            z = width = None
            total = F.lit(0).cast("bigint")
            for j in range(MAX_VARINT_BYTES):
                total = total + F.shiftleft((b[j] % 128).cast("bigint"), 7 * j)
                z = F.when(b[j] < 128, total) if z is None else z.when(b[j] < 128, total)
                width = (F.when(b[j] < 128, F.lit(j + 1)) if width is None
                         else width.when(b[j] < 128, F.lit(j + 1)))

            def with_varint(v):
                # Odd zigzag values are negative lengths; lengths past the
                # body are invalid too and never reach the int cast.
                size = F.when((v["z"] % 2 == 0) & (F.shiftright(v["z"], 1) <= length),
                              F.shiftright(v["z"], 1).cast("int"))
                return F.struct((pos + v["w"]).alias("start"), size.alias("size"))

            def with_field(u):
                raw = F.substring(body, u["start"], u["size"])
                ok = (acc["ok"] & u["start"].isNotNull() & u["size"].isNotNull()
                      & (u["start"] + u["size"] - 1 <= length))
                return _let(raw, lambda r: _let(
                    F.coalesce(ok & F.is_valid_utf8(r.cast("string")), F.lit(False)),
                    lambda good: F.struct(
                        F.when(good, u["start"] + u["size"]).otherwise(pos).alias("pos"),
                        good.alias("ok"), F.concat(acc["vals"], F.array(r)).alias("vals"))))

            located = _let(F.struct(z.alias("z"), width.alias("w")), with_varint)
            return _let(located, with_field)

        init = F.struct(F.lit(FRAME_BYTES + 1).alias("pos"), frame_ok.alias("ok"),
                        F.array().cast("array<binary>").alias("vals"))
        final = F.aggregate(F.sequence(F.lit(1), F.lit(n_fields)), init, step)
        return _let(final, lambda st: F.struct(
            frame_ok.alias("frame_ok"),
            F.coalesce(st["ok"] & (st["pos"] - 1 == length), F.lit(False)).alias("ok"),
            st["vals"].alias("vals")))

    return _let(F.struct(body_bytes(body).alias("b"), F.octet_length(body).alias("n")), walk)
