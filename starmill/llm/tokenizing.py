"""Broadcastable tokenizer definitions and token id checksums."""

from __future__ import annotations

import os
from dataclasses import dataclass
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from starmill.llm.kernels import tokens
from starmill.operators.shards import map_batches


@dataclass(frozen=True)
class Vocabulary:
    """A Hugging Face tokenizer's JSON ``definition`` and its end-of-sequence (EOS) token id."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, filename: str, end_id: int, folder: str | None = None) -> Vocabulary:
        """Load a file from ``folder`` (default ``$TOKENIZER_DIR``); only the driver needs it."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], filename)
        return cls(path.read_text(encoding="utf-8"), end_id)

    def largest_id(self) -> int:
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    def for_tasks(self, spark: SparkSession) -> dict[str, Any]:
        broadcast = spark.sparkContext.broadcast({"definition": self.definition})
        return {"shared": broadcast, "end_id": self.end_id}


def with_checksum(df: DataFrame, id_bytes: int | None = None) -> DataFrame:
    """Replace ``ids`` with ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers.

    ``ids`` is an array or, if ``id_bytes`` is set, packed little-endian integers of that width.
    """
    other_fields = [f"{name} {dtype}" for name, dtype in df.dtypes if name != "ids"]
    schema = ", ".join([*other_fields, "ids_crc32 long"])
    return map_batches(df, tokens.checksums, schema, id_bytes=id_bytes)
