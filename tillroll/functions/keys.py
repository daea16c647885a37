"""Key derivation: name-derived catalogue ids and row-content digests."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# BLAKE2b accepts keys of at most 64 bytes and digests of 1 to 64 bytes.
MAX_KEY_BYTES = 64


def _keyed_hex_function(size: int):
    """A function ``name -> hex id`` that refers to nothing but the standard library,
    so Spark ships it to Python workers by value and they need not import this
    package."""

    def keyed_hex(name):
        import hashlib

        if name is None or name != name:  # missing values arrive as None or NaN
            return None
        key = name.encode("utf-8")
        if len(key) > 64:
            return None
        return hashlib.blake2b(b"", key=key, digest_size=size).hexdigest()

    return keyed_hex


def name_key(name, length: int = 12) -> Column:
    """Deterministic id of ``2 * length`` lower-case hex characters for a name.

    The id is the BLAKE2b digest of the empty message keyed with the UTF-8 bytes of
    the name, the way catalogue ids are made. A null name or one longer than 64
    bytes has no id. Spark has no BLAKE2 function, so this is a vectorised pandas
    UDF; it runs per Arrow batch on the executors.
    """
    if not 1 <= length <= MAX_KEY_BYTES:
        raise ValueError("length must be between 1 and 64 bytes")
    one = _keyed_hex_function(length)

    @F.pandas_udf(T.StringType())
    def keyed(names: pd.Series) -> pd.Series:
        return names.map(one)

    return keyed(F.col(name) if isinstance(name, str) else name)


def content_digest(*columns) -> Column:
    """SHA-256 of a row's full content, for deduplication state kept by key.

    Serialises the columns as one JSON object; with a fixed schema that text is a
    one-to-one image of the values (null fields are omitted, array order is kept).
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.sha2(F.to_json(F.struct(*cols)), 256)
