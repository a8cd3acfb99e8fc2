"""Job configuration: one frozen dataclass per section of the YAML file."""

from __future__ import annotations

import datetime as dt
from contextlib import suppress
from dataclasses import dataclass, field, fields, replace
from pathlib import Path
from typing import Any

import yaml


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


def _coerce_setting(default: Any, value: Any, key: str) -> Any:
    """Coerce a number, boolean or list to its default's type. YAML parses ``1e-2`` as a string."""
    if isinstance(default, tuple):
        _require(isinstance(value, list | tuple), f"{key} must be a list")
        return tuple(_coerce_setting(default[0], item, key) for item in value)
    if isinstance(default, float) and type(value) in (int, str):
        with suppress(ValueError):
            return float(value)
    if isinstance(default, int | float):
        expected = type(default)
        _require(
            type(value) is expected,
            f"{key} must be of type {expected.__name__}, not {value!r}",
        )
    return value


def to_epoch_seconds(timestamp: str | dt.date) -> int:
    """Convert an ISO date or datetime to epoch seconds, assuming UTC if it has no time zone."""
    parsed = dt.datetime.fromisoformat(str(timestamp))
    return int(parsed.replace(tzinfo=parsed.tzinfo or dt.UTC).timestamp())


@dataclass(frozen=True)
class Project:
    name: str = "starmill"
    random_seed: int = 42


@dataclass(frozen=True)
class Paths:
    """Data locations. Each table is a path relative to ``base``, an absolute path or a URI."""

    base: str | None = None
    ratings: str = "ratings"
    movies: str = "movies"
    tags: str = "movie_tags"
    feed: str = "rating_feed"
    rating_lines: str = "rating_lines"
    movie_lines: str = "movie_lines"
    tag_lines: str = "tag_lines"
    model: str = ""
    output_dir: str | None = None


@dataclass(frozen=True)
class Profiling:
    """Profiling report sizes and the minimum rating counts for a movie to be included."""

    top_movies: int = 10
    min_movie_ratings: int = 50
    cluster_min_movie_ratings: int = 1000
    top_tags: int = 5
    percentiles: tuple[int, ...] = (10, 25, 50, 75, 90, 99)


@dataclass(frozen=True)
class Preprocessing:
    min_user_ratings: int = 20
    min_movie_raters: int = 5
    latest_only: bool = False
    train_split: float = 0.8
    use_time_split: bool = False
    time_split_threshold: str | dt.date = "2018-01-01"
    subset_fraction: float = 0.1

    def __post_init__(self) -> None:
        _require(0 < self.train_split < 1, "train_split must lie between 0 and 1")
        _require(
            0 <= self.subset_fraction <= 1, "subset_fraction must lie between 0 and 1"
        )
        to_epoch_seconds(self.time_split_threshold)

    @property
    def cutoff(self) -> int:
        """Start of the test period (inclusive), in epoch seconds."""
        return to_epoch_seconds(self.time_split_threshold)


@dataclass(frozen=True)
class Als:
    """ALS hyperparameters and the column names of the source ratings table."""

    rank: int = 10
    max_iter: int = 10
    reg_param: float = 0.1
    nonnegative: bool = True
    cold_start_strategy: str = "drop"
    user_col: str = "user_id"
    item_col: str = "movie_id"
    rating_col: str = "rating"

    def __post_init__(self) -> None:
        _require(
            self.rank >= 1 and self.max_iter >= 1,
            "rank and max_iter must be at least 1",
        )
        _require(self.reg_param > 0, "reg_param must be positive")
        _require(
            self.cold_start_strategy in ("drop", "nan"),
            "cold_start_strategy must be 'drop' or 'nan'",
        )


@dataclass(frozen=True)
class AlsTuning:
    """Settings for grid search, single-parameter sweeps, cross-validation and backtesting."""

    rank: tuple[int, ...] = (10, 20, 50)
    max_iter: tuple[int, ...] = (10, 20)
    reg_param: tuple[float, ...] = (0.05, 0.1, 0.2)
    rank_sweep: tuple[int, ...] = (5, 10, 20, 50, 100)
    reg_sweep: tuple[float, ...] = (0.01, 0.05, 0.1, 0.2, 0.5)
    iter_sweep: tuple[int, ...] = (5, 10, 15, 20)
    folds: int = 5
    backtest_years: tuple[int, ...] = (2016, 2017, 2018, 2019)
    concurrent_fits: int = 6

    def __post_init__(self) -> None:
        _require(
            bool(self.rank and self.max_iter and self.reg_param), "the grid is empty"
        )
        _require(self.folds >= 2, "folds must be at least 2")
        _require(self.concurrent_fits >= 1, "concurrent_fits must be at least 1")


@dataclass(frozen=True)
class Baselines:
    """Settings for the baseline models that ALS is compared against."""

    enabled: bool = False
    movie_damping: float = 25.0
    user_damping: float = 10.0
    n_factors: int = 50
    n_epochs: int = 20
    factor_reg: float = 0.1
    factor_damping: float = 2.0
    neighbors: int = 20
    default_rating: float = 3.5

    def __post_init__(self) -> None:
        _require(self.neighbors >= 1, "neighbors must be at least 1")


@dataclass(frozen=True)
class Decay:
    """Time decay settings: the half-life and the reference time for computing rating age."""

    as_of: str | dt.date = "2020-01-01"
    half_life_days: float = 365.0

    def __post_init__(self) -> None:
        _require(self.half_life_days > 0, "half_life_days must be positive")
        to_epoch_seconds(self.as_of)


@dataclass(frozen=True)
class Evaluation:
    top_k: int = 10
    rating_threshold: float = 4.0
    rmse_target: float = 0.85
    precision_target: float = 0.35

    def __post_init__(self) -> None:
        _require(self.top_k >= 1, "top_k must be at least 1")


@dataclass(frozen=True)
class Serving:
    """Model serving settings, including the accuracy/speed trade-off of approximate jobs."""

    keep_cold_rows: bool = True
    exclude_seen: bool = False
    lookup_k: int = 5
    hit_share: float = 0.95
    score_share: float = 0.9
    leading_ratings: int = 32

    def __post_init__(self) -> None:
        _require(0 <= self.hit_share <= 1, "hit_share must lie between 0 and 1")
        _require(0 <= self.score_share <= 1, "score_share must lie between 0 and 1")
        _require(
            min(self.lookup_k, self.leading_ratings) >= 1,
            "list lengths must be at least 1",
        )


@dataclass(frozen=True)
class Streaming:
    """Without a ``trigger_interval``, a streaming job processes the available data and stops."""

    trigger_interval: str | None = None
    max_files_per_batch: int | None = 1000


@dataclass(frozen=True)
class Spark:
    """Spark session settings; unset values fall back to the cluster defaults."""

    app_name: str = "starmill"
    shuffle_partitions: int | None = None
    driver_memory: str | None = None
    executor_memory: str | None = None
    log_level: str = "WARN"
    options: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Config:
    project: Project = Project()
    paths: Paths = Paths()
    profiling: Profiling = Profiling()
    preprocessing: Preprocessing = Preprocessing()
    als: Als = Als()
    als_tuning: AlsTuning = AlsTuning()
    baselines: Baselines = Baselines()
    decay: Decay = Decay()
    evaluation: Evaluation = Evaluation()
    serving: Serving = Serving()
    streaming: Streaming = Streaming()
    spark: Spark = field(default_factory=Spark)

    @property
    def seed(self) -> int:
        return self.project.random_seed

    def override(self, **sections: dict[str, Any] | None) -> Config:
        """Return a copy with the given settings overridden, e.g. ``override(als={"rank": 20})``."""
        updated_sections = {}
        for name, settings in sections.items():
            _require(
                name in {f.name for f in fields(self)}, f"unknown section '{name}'"
            )
            section = getattr(self, name)
            overrides = settings or {}
            _require(isinstance(overrides, dict), f"section '{name}' must be a mapping")
            defaults = {f.name: f.default for f in fields(section)}
            unknown_keys = sorted(set(overrides) - set(defaults))
            _require(
                not unknown_keys,
                f"unknown settings in '{name}': {', '.join(unknown_keys)}",
            )
            values = {
                k: _coerce_setting(defaults[k], overrides[k], f"{name}.{k}")
                for k in overrides
            }
            updated_sections[name] = replace(section, **values)
        return replace(self, **updated_sections)


DEFAULTS = Config()


def load_config(path: str | Path) -> Config:
    """Load a YAML configuration. Raise if the file is missing or contains an unknown setting."""
    sections = yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}
    _require(isinstance(sections, dict), f"{path} does not hold a mapping of sections")
    return DEFAULTS.override(**sections)
