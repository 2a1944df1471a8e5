"""Relational, window, statistical, text, graph and model jobs over DataFrames."""
