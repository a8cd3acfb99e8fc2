"""Mix sources to target weights using full epochs plus a quality-weighted sample."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.figures import collect_metrics
from starmill.functions.aggregates import total
from starmill.functions.numbers import hash_uniform
from starmill.llm.documents import (
    replicate_documents,
    content_hash,
    doc_id,
    row_number,
    text,
    wrap_documents,
)
from starmill.llm.running import with_prefix_sums
from starmill.operators.joins import Lookup
from starmill.workspace import drop_staged, stage

_MIN_QUALITY_WEIGHT = 1e-200
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[!#$%&*+<=>@\\^_{|}~]"


def word_count() -> Column:
    return F.regexp_count(text(), F.lit(_WORD_PATTERN)).cast("long")


def plain_text_weight() -> Column:
    """Return a heuristic quality weight: 1 with no symbols, halved for every 2% of symbols."""
    symbol_ratio = F.regexp_count(text(), F.lit(_SYMBOL_PATTERN)) / F.greatest(
        F.octet_length(text()), F.lit(1)
    )
    return F.pow(0.5, symbol_ratio / 0.02)


def _source_key(source: Column) -> Column:
    """Return a non-null key that sorts sources by code point, with nulls last."""
    return F.ifnull(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def _content_key() -> Column:
    return content_hash(_source_key(F.col("source")))


@dataclass(frozen=True)
class Mixture:
    """A data mixture that splits ``volume`` times the corpus size across sources by weight.

    ``weights`` maps sources to weights (unlisted sources get 0), or is a sequence cycled over the
    sorted sources. Each target is capped at ``max_epochs`` times the source size, and the excess is
    redistributed to the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 4.0
    seed: int = 42

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_epochs) < 0:
            raise ValueError(
                "weights are needed, and no weight, volume or epoch may be negative"
            )

    def plan(
        self,
        documents: DataFrame,
        quality: Column | None = None,
        size: Column | None = None,
    ) -> DataFrame:
        """Compute the number of ``copies`` of each row in the mix and their total size, ``taken``.

        The other columns are ``doc_id``, ``source``, ``size`` (word count by default), ``content``,
        ``source_size``, ``target`` and ``key``. Every document is included once per full epoch of
        its source. The remainder is filled by weighted sampling (Efraimidis and Spirakis, 2006):
        each row gets an exponential key divided by its ``quality``, and rows are selected in
        ascending key order while that moves the source closer to its target. Each source therefore
        ends within half a document of its target. Keys depend only on the seed and the row, and a
        source may span any number of tasks.

        A null text, or a null or negative ``size``, counts as size 0. Null sources form their own
        group, sorted last. Rows with null or non-positive quality are sampled last. Duplicate rows
        and rows with a null id all count. Other columns are ignored, and empty input returns no
        rows.
        """
        doc_size = F.greatest(
            (word_count() if size is None else size).cast("long"), F.lit(0)
        )
        id_cols = doc_id(), _content_key(), row_number()
        sized_df = documents.select(
            *id_cols, *self._queue_place(quality), doc_size.alias("size")
        )
        staged = stage(sized_df, size=total("size"))
        targets = self._targets(staged.frame, self.volume * staged.measures["size"])
        sort_cols = ("source_key", "key", "content", "doc_id", "row")
        cumulative_df = with_prefix_sums(staged.frame, sort_cols, before=F.col("size"))
        drop_staged(staged.frame)

        epochs = F.expr("ifnull(floor(try_divide(target, source_size)), 0)")
        midpoint = epochs * F.col("source_size") + F.expr(
            "before - source_start + size / 2"
        )
        copies = epochs + (midpoint < F.col("target")).cast("long")
        return targets.join(cumulative_df).select(
            "doc_id",
            F.expr("if(source_key = '1', NULL, substr(source_key, 2))").alias("source"),
            "size",
            "source_size",
            "target",
            copies.alias("copies"),
            (copies * F.col("size")).alias("taken"),
            "key",
            "content",
        )

    def mix(
        self,
        documents: DataFrame,
        quality: Column | None = None,
        size: Column | None = None,
    ) -> DataFrame:
        """Replicate each document, with all its columns, as many times as ``plan`` specifies.

        To avoid shuffling text, each row recomputes its sampling key and compares it with the
        source's cutoff: the largest key among the rows with the most copies.
        """
        plan_df = stage(self.plan(documents, quality, size)).frame
        keyed_plan_df = plan_df.withColumn("source_key", _source_key(F.col("source")))
        cutoff = F.max(F.struct("copies", "key")).alias("last")
        cutoffs_df = keyed_plan_df.groupBy("source_key").agg(
            cutoff, F.count("*").alias("n_rows")
        )
        cutoffs = Lookup.counted(cutoffs_df, "source_key", size="n_rows").select("last")
        default_copies = F.col("last.copies") - (F.col("key") > F.col("last.key")).cast(
            "long"
        )
        wrapped_df = wrap_documents(
            documents, _content_key(), *self._queue_place(quality)
        )
        mixed_df = replicate_documents(
            *(
                cutoffs.join(df).withColumn("usual", default_copies)
                for df in (wrapped_df, keyed_plan_df)
            )
        )
        drop_staged(plan_df)
        return mixed_df

    def _queue_place(self, quality: Column | None) -> tuple[Column, Column]:
        """Return a document's ``source_key`` and its exponential sampling ``key`` in that source."""
        raw_weight = plain_text_weight() if quality is None else quality.cast("double")
        weight = F.greatest(F.nanvl(raw_weight, F.lit(0.0)), F.lit(_MIN_QUALITY_WEIGHT))
        exp_sample = -F.log1p(
            -hash_uniform(self.seed, F.col("doc_id").cast("long"), _content_key())
        )
        return _source_key(F.col("source")).alias("source_key"), (
            exp_sample / weight
        ).alias("key")

    def _weight(self) -> Column:
        if isinstance(self.weights, Mapping):
            keys = F.array(*(_source_key(F.lit(source)) for source in self.weights))
            weight_map = F.map_from_arrays(
                keys, F.lit(list(map(float, self.weights.values())))
            )
            return F.ifnull(F.try_element_at(weight_map, "source_key"), F.lit(0.0))
        weight_index = (F.col("place") % len(self.weights)).cast("int")
        return F.lit(list(map(float, self.weights)))[weight_index]

    def _targets(self, df: DataFrame, budget: float) -> Lookup:
        """Compute each source's target size by water-filling.

        The size per unit of weight increases until the uncapped sources use the remaining budget.
        """
        sizes_df = df.groupBy("source_key").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("n_rows")
        )
        ordered_df = with_prefix_sums(
            sizes_df, ["source_key"], place=F.lit(1), source_start=F.col("source_size")
        )
        weighted_df = ordered_df.withColumn("weight", self._weight())
        sources = Lookup.counted(weighted_df, "source_key", size="n_rows")
        weight = F.col("weight")
        cap = float(self.max_epochs) * F.col("source_size")
        scale, n_capped = 0.0, -1
        while True:
            is_capped = weight * scale >= cap
            metrics = collect_metrics(
                sources.frame.agg(
                    F.count_if(is_capped).alias("n_full"),
                    total(F.when(is_capped, cap)).alias("used"),
                    total(F.when(~is_capped, weight)).alias("open_weight"),
                )
            )
            if metrics["n_full"] <= n_capped or not metrics["open_weight"]:
                target = F.least(weight * scale, cap).alias("target")
                return sources.select("source_size", "source_start", target)
            scale = (budget - metrics["used"]) / metrics["open_weight"]
            n_capped = metrics["n_full"]
