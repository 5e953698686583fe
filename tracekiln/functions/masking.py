"""Hash-based masking of identifiers."""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Callable, Iterable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracekiln.functions.columns import ColumnOrName, as_column, built_once

_DIGESTS = {
    "md5": F.md5,
    "sha1": F.sha1,
    **{f"sha{bits}": partial(F.sha2, numBits=bits) for bits in (224, 256, 384, 512)},
}

# Mask method -> (hash algorithm, hex digits to keep, whether to generate a salt by default).
MASK_METHODS = {
    "sha2-salted": ("sha256", 32, True),
    "sha1-raw": ("sha1", None, False),
    "none": (None, None, False),
    **{digest: (digest, None, True) for digest in _DIGESTS},
}

_SALT_BYTES = 32


class Masker:
    """Masks a string with the hex digest of a salt followed by the string's UTF-8 bytes.

    `sha2-salted` is intended for releases. `sha1-raw` reproduces legacy unsalted releases and is
    vulnerable to dictionary attacks. `none` disables hashing for debugging. A hash algorithm can
    also be specified directly. If no salt is provided, salted methods generate 32 random bytes
    once per masker.
    """

    def __init__(
        self,
        method: str = "sha2-salted",
        salt: bytes | str | None = None,
        truncate: int | None = None,
    ) -> None:
        if method not in MASK_METHODS:
            supported_methods = ", ".join(MASK_METHODS)
            raise ValueError(
                f"unknown mask method {method!r}; choose from {supported_methods}"
            )
        self.method = method
        self._digest, default_length, is_salted = MASK_METHODS[method]
        self._truncate = default_length if truncate is None else truncate
        self.is_random = is_salted and salt is None
        if salt is None:
            salt = secrets.token_bytes(_SALT_BYTES) if is_salted else b""
        self._salt = salt.encode() if isinstance(salt, str) else bytes(salt)

    def __call__(self, text: Column) -> Column:
        if self._digest:
            text = _DIGESTS[self._digest](
                F.concat(_salt_subquery(self._salt), text.cast("binary"))
            )
        return text if self._truncate is None else F.substring(text, 1, self._truncate)

    def __repr__(self) -> str:
        return f"Masker({self.method!r})"

    def fingerprint(self) -> str:
        """Return a hash that identifies the masking configuration without exposing the salt."""
        method = f"{self._digest}/{self._truncate}".encode()
        return hashlib.pbkdf2_hmac(
            "sha256", self._salt.hex().encode(), method, 10_000
        ).hex()


def mask_column(text: ColumnOrName, masker: Callable[[Column], Column]) -> Column:
    """Mask a string column. Null and empty values become '' so missing data stays identifiable."""
    text = as_column(text)
    return F.when(text != "", masker(text)).otherwise("")


def mask_fields(
    df: DataFrame, columns: Iterable[str], masker: Callable[[Column], Column]
) -> DataFrame:
    """Return `df` with the given columns masked."""
    return df.withColumns({name: mask_column(name, masker) for name in columns})


@built_once
def _salt_subquery(salt: bytes) -> Column:
    """Wrap the salt in a scalar subquery. A literal would leak into plans and Spark's event log."""
    return SparkSession.active().createDataFrame(pa.table({"salt": [salt]})).scalar()
