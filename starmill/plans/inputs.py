"""Derived views of the input tables, shared by most jobs."""

from __future__ import annotations

from contextlib import suppress
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.ratings import is_valid_rating
from starmill.models.factors import FactorModel
from starmill.operators import cleaning, splits
from starmill.operators.splits import Split
from starmill.sources.dataset import Dataset, is_csv
from starmill.workspace import StagedFrame, stage, write_table


class PreparedSplit(NamedTuple):
    """A materialized split with its sizes and the user counts before and after filtering."""

    split: Split
    counts: dict[str, int]


class Inputs(Dataset):
    @cached_property
    def valid(self) -> DataFrame:
        """In-range ratings with no null fields. CSV input is parsed only once."""
        return cleaning.filter_valid_ratings(
            self._parsed.frame if self._parsed else self.ratings()
        )

    @cached_property
    def _parsed(self) -> StagedFrame | None:
        if not is_csv(self.path(self.config.paths.ratings)):
            return None
        return stage(self.ratings(), valid=F.count_if(is_valid_rating()))

    def rejected_lines(self) -> dict[str, int]:
        """Count rejected lines in the ratings and movies tables, for CSV input only."""
        counts = {}
        if self._parsed:
            counts["ratings"] = self._parsed.n_rows - self._parsed.measures["valid"]
        with suppress(FileNotFoundError):
            if is_csv(self.path(self.config.paths.movies)):
                counts["movies"] = (
                    self._catalog_rows().where(F.isnull("movie_id")).count()
                )
        return counts

    @cached_property
    def active(self) -> cleaning.ActiveRatings:
        """Valid ratings from users who pass the cold-start filter."""
        return cleaning.filter_active_users(
            self.valid, self.config.preprocessing.min_user_ratings
        )

    @cached_property
    def active_rows(self) -> DataFrame:
        """Active users' ratings, for jobs that read them more than once."""
        return self.active.for_reuse()

    @cached_property
    def active_by_time(self) -> Split:
        """Time-based split of active users' ratings, used to train and evaluate a new model."""
        return splits.split_by_time(self.active_rows, self.config.preprocessing.cutoff)

    @cached_property
    def valid_by_time(self) -> Split:
        """Time-based split of all valid ratings, used to evaluate a saved model.

        The train set holds the ratings that the model may have seen.
        """
        return splits.split_by_time(self.valid, self.config.preprocessing.cutoff)

    @cached_property
    def model(self) -> FactorModel:
        return FactorModel.load(self.spark, self.model_folder())

    def prepare(self, path: str | None = None) -> PreparedSplit:
        """Filter and split as configured, then materialize so all readers see the same rows."""
        settings = self.config.preprocessing
        ratings = self.active.frame
        if settings.latest_only:
            ratings = cleaning.current_ratings(ratings)
        if settings.use_time_split:
            split_df = splits.split_by_time(ratings, settings.cutoff).frame
        else:
            split_df = splits.split_at_random(
                ratings, settings.train_split, self.config.seed
            ).frame
        row_counts = splits.split_row_counts()
        stored = (
            write_table(split_df, path, **row_counts)
            if path
            else stage(split_df, **row_counts)
        )
        return PreparedSplit(
            Split(stored.frame), self.active.user_counts | stored.measures
        )
