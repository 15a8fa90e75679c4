"""Tables for analysts without personal identifiers: keyed pseudonyms in place of customer numbers, and sealed values.

A pseudonym is a keyed hash (HMAC-SHA-256), so nobody without the secret can find a customer's key by trying all numbers. The
secret never stands in a query plan, where logs would keep it: it goes to the tasks within the functions that use it.
"""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sealed numbers are padded to one length, which would else tell their size.
SEALED_WIDTH = 32


def _digest(secret: bytes, purpose: str, text: str) -> bytes:
    return hmac.new(secret, f"{purpose}:{text}".encode(), hashlib.sha256).digest()


def pseudonym(number: Column, secret: bytes) -> Column:
    """The customer's key under ``secret``, as lower-case hex; null for null."""
    @F.pandas_udf("string")
    def keys(numbers: pd.Series) -> pd.Series:
        return numbers.map(lambda text: None if text is None else _digest(secret, "customer", text).hex())

    return keys(number.cast("string"))


def _sealing_key(customer_key: Column, secret: bytes) -> Column:
    @F.pandas_udf("binary")
    def keys(names: pd.Series) -> pd.Series:
        return names.map(lambda text: None if text is None else _digest(secret, "values", text))

    return keys(customer_key)


def release_customers(customers: DataFrame, secret: bytes, identifiers: list[str], sealed: list[str], number: str = "CustomerId") -> DataFrame:
    """The customers with ``customer_key`` in place of the ``identifiers``, and the ``sealed`` columns encrypted (AES-GCM) under a
    key per customer. A null stays null."""
    keyed = customers.withColumn("customer_key", pseudonym(F.col(number), secret)).withColumn("_key", _sealing_key(F.col("customer_key"), secret))
    closed = {name: F.aes_encrypt(F.lpad(F.col(name).cast("string"), SEALED_WIDTH, " ").cast("binary"), F.col("_key"), F.lit("GCM")) for name in sealed}
    kept = [name for name in customers.columns if name not in identifiers]
    return keyed.withColumns(closed).select("customer_key", *kept)


def unseal(released: DataFrame, secret: bytes, sealed: dict[str, str]) -> DataFrame:
    """Open encrypted columns of released customers; ``sealed`` gives the type of each. A wrong secret raises an error."""
    opened = {name: F.trim(F.aes_decrypt(F.col(name), F.col("_key"), F.lit("GCM")).cast("string")).cast(kind) for name, kind in sealed.items()}
    return released.withColumn("_key", _sealing_key(F.col("customer_key"), secret)).withColumns(opened).drop("_key")


def release_log(log: DataFrame, secret: bytes, dropped: list[str], number: str = "customer_id") -> DataFrame:
    """One row per logged prediction with ``customer_key`` in place of the customer's number and without the ``dropped`` columns."""
    kept = [name for name in log.columns if name not in (number, "id", *dropped)]
    return log.dropDuplicates(["id"]).select("id", pseudonym(F.col(number), secret).alias("customer_key"), *kept)
