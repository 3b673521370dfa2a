"""Materialized pipeline stages from raw trips to predictions, shared by the trip and model jobs."""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from meterlake.ml.artifacts import Artifact, load_artifact
from meterlake.ml.promotion import (
    PROVENANCE_FILE,
    find_promoted_model,
    provenance,
    record_scoring,
)
from meterlake.ml.scoring import score_batch
from meterlake.ml.settings import PRESETS, BoostingSettings
from meterlake.ml.trainers import channel_trainer, train_from_channels
from meterlake.operators.cleaning import clean_trips
from meterlake.operators.features import build_features
from meterlake.operators.splits import holdout_channels, training_channel_filters
from meterlake.periods import STUDY, StudyDates
from meterlake.schemas import CLEAN_TRIP_COLUMNS, FEATURE_TABLE_COLUMNS
from meterlake.session import session_settings, run_concurrently
from meterlake.sources.catalog import TableLayout, register_table, write_table
from meterlake.sources.channels import decode_missing, read_channel, write_channels
from meterlake.sources.lake import Dataset, Lake
from meterlake.sources.monthly_table import MonthlyTable
from meterlake.sources.predictions import register_predictions, write_predictions
from meterlake.sources.tables import read_table, table_path

ZONE_BUCKETS = 2
TIP_MODEL = "tips-default"

Trainer = Callable[[SparkSession, str, str, str, BoostingSettings], Artifact]


class Stage(NamedTuple):
    """A DataFrame and its ``origin``, a version path or input fingerprint that changes whenever the data does."""

    rows: DataFrame
    origin: str


class TripFlow:
    """Lazily builds each stage in the lake from its upstream stages.

    A completed stage records a fingerprint of its inputs and is reused until that fingerprint changes.
    Rerunning an interrupted pipeline therefore resumes it, and new raw files or changed settings rebuild
    only the stages that depend on them.

    Features are built from the partitioned table, including reloaded months, if it exists and is up to date.
    Otherwise they are computed directly from the raw trips, without materializing the intermediate tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        lake_root: str | None = None,
        dates: StudyDates = STUDY,
        read_only: bool = False,
    ) -> None:
        self.spark = spark
        self.lake = Lake(spark, lake_root, read_only)
        self._data_dir = data_dir
        self._dates = dates

    @cached_property
    def raw(self) -> Stage:
        """The raw source trips, which are never modified."""
        origin = self.lake.storage.fingerprint(
            table_path(self._data_dir, "yellow_trips")
        )
        return Stage(read_table(self.spark, self._data_dir, "yellow_trips"), origin)

    @cached_property
    def cleaned(self) -> Stage:
        """The cleaned trips, computed on the fly."""
        period = self._dates.period
        return Stage(clean_trips(self.raw.rows, period), f"{self.raw.origin}; {period}")

    @cached_property
    def clean(self) -> Stage:
        """The materialized table of cleaned trips."""
        layout = TableLayout(CLEAN_TRIP_COLUMNS)
        return self._table(
            "processed/trips_clean",
            layout,
            lambda: self.cleaned.rows,
            self.cleaned.origin,
        )

    def monthly_table(
        self,
        buckets: int | None = ZONE_BUCKETS,
        from_raw: bool = False,
        files_per_bucket: int = 1,
    ) -> MonthlyTable:
        """Return the cleaned trips partitioned by month, built from the stored clean table unless ``from_raw``."""
        make_table = partial(
            MonthlyTable, self.lake, buckets=buckets, files_per_bucket=files_per_bucket
        )

        def write(version_dir: str) -> None:
            make_table(version_dir).write(
                (self.cleaned if from_raw else self.clean).rows, self._dates.period
            )

        return make_table(self._by_month(buckets).ensure(write, self.cleaned.origin))

    @cached_property
    def partitioned(self) -> Stage:
        """The clean table, partitioned by month and bucketed by pickup zone."""
        table = self.monthly_table()
        return Stage(
            table.read(),
            "; ".join(filter(None, [self.cleaned.origin, table.last_reload()])),
        )

    @cached_property
    def features(self) -> Stage:
        """The feature table, partitioned by split."""
        source = (
            self.partitioned
            if self._by_month(ZONE_BUCKETS).current(self.cleaned.origin)
            else self.cleaned
        )
        valid_from = self._dates.valid_from
        # Disable bucketed scans: Spark would skip the shuffle when grouping by zone and run only one task per bucket.
        with session_settings(
            self.spark, {"spark.sql.sources.bucketing.enabled": "false"}
        ):
            return self._table(
                "features/trip_features",
                TableLayout(FEATURE_TABLE_COLUMNS, partitioned_by=("split",)),
                lambda: build_features(source.rows, valid_from),
                f"{source.origin}; valid from {valid_from}",
            )

    @cached_property
    def channels(self) -> str:
        """The root directory of the ``train`` and ``validation`` channels."""
        return self.lake.dataset("features/channels").ensure(
            lambda version_dir: write_channels(
                self.features.rows, version_dir, training_channel_filters()
            ),
            self.features.origin,
        )

    def holdout_channels(self, relative_path: str = "features/holdout_channels") -> str:
        """Return the root directory of the compact ``train``, ``validation`` and ``test`` channels."""
        channel_filters = holdout_channels(self._dates.test_from)
        return self.lake.dataset(relative_path).ensure(
            lambda version_dir: write_channels(
                self.features.rows, version_dir, channel_filters, compact=True
            ),
            f"{self.features.origin}; test from {self._dates.test_from}",
        )

    def model(
        self,
        job_name: str = TIP_MODEL,
        settings: BoostingSettings = PRESETS["default"],
        trainer: Trainer = train_from_channels,
        channels_dir: str | None = None,
    ) -> str:
        """Return the model directory for ``job_name``, training on the feature table's channels if needed."""

        def train(version_dir: str) -> None:
            root = channels_dir or self.channels
            trainer(
                self.spark, f"{root}/train", f"{root}/validation", version_dir, settings
            )

        return self._trained(job_name, self._recipe(trainer, settings), train)

    def models(self, runs: Mapping[str, BoostingSettings]) -> list[str]:
        """Like :meth:`model`, but train several runs concurrently on data prepared once. Runs must share a seed."""
        fingerprints = {
            name: self._recipe(train_from_channels, settings)
            for name, settings in runs.items()
        }
        if pending_jobs := [
            name
            for name in runs
            if not self._model_versions(name).current(fingerprints[name])
        ]:
            (seed,) = {settings.seed for settings in runs.values()}
            with channel_trainer(
                self.spark,
                f"{self.channels}/train",
                f"{self.channels}/validation",
                seed,
            ) as train:
                train_fns = {
                    name: partial(train, settings=runs[name]) for name in pending_jobs
                }
                run_concurrently(
                    self.spark,
                    *(
                        partial(
                            self._trained, name, fingerprints[name], train_fns[name]
                        )
                        for name in pending_jobs
                    ),
                )
        return [self._model_versions(name).latest() for name in runs]

    def serving_model(self) -> str:
        """Return the approved model's directory, falling back to the candidate and then the latest tip model.

        A new model is trained only if none of these exists.
        """
        promoted_dir = find_promoted_model(
            self.lake, "approved"
        ) or find_promoted_model(self.lake, "candidate")
        return promoted_dir or self._model_versions(TIP_MODEL).latest() or self.model()

    def validation_model(self, model_dir: str | None = None) -> str:
        """Return the directory of a model that can be evaluated on this pipeline's validation split without leakage.

        Use the candidate, or else the tip model, if it was trained on the current features; otherwise train one.
        Raise ``ValueError`` if ``model_dir`` is given and its training period extends into the validation split.
        """
        if model_dir:
            training_cutoff = provenance(self.lake, model_dir).get("trained_before")
            if (
                training_cutoff
                and datetime.fromisoformat(training_cutoff) > self._dates.valid_from
            ):
                raise ValueError(
                    f"the model in {model_dir} has learned from trips up to {training_cutoff}"
                )
            return model_dir
        for version_dir in (
            find_promoted_model(self.lake, "candidate"),
            self._model_versions(TIP_MODEL).latest(),
        ):
            if (
                version_dir
                and provenance(self.lake, version_dir).get("features")
                == self.features.origin
            ):
                return version_dir
        return self.model()

    def score_validation(self, model_dir: str) -> DataFrame:
        """Return actual and predicted tips for every row of the validation channel, without writing them."""
        validation_df = decode_missing(
            read_channel(self.spark, f"{self.channels}/validation")
        )
        return score_batch(load_artifact(self.spark, model_dir).model, validation_df)

    def predictions(self, job_name: str, model_dir: str) -> Stage:
        """Return the materialized output of the scoring job ``job_name``."""

        def write(output_dir: str) -> None:
            write_predictions(self.score_validation(model_dir), output_dir)
            record_scoring(self.lake, output_dir, model_dir)

        version_dir = self.lake.dataset(f"outputs/predictions/{job_name}").ensure(
            write, f"{model_dir}; {self.channels}"
        )
        return Stage(
            register_predictions(self.spark, self.lake.table(version_dir), version_dir),
            version_dir,
        )

    def _model_versions(self, job_name: str) -> Dataset:
        return self.lake.dataset(f"models/{job_name}")

    def _recipe(self, trainer: Trainer, settings: BoostingSettings) -> str:
        return f"{self.features.origin}; {trainer.__name__}; {settings}"

    def _trained(
        self, job_name: str, fingerprint: str, train_fn: Callable[[str], object]
    ) -> str:
        def write(version_dir: str) -> None:
            train_fn(version_dir)
            lineage = {
                "features": self.features.origin,
                "trained_before": self._dates.valid_from.isoformat(),
            }
            self.lake.storage.write_json(
                f"{version_dir}/{PROVENANCE_FILE}",
                {"job_name": job_name, "run": version_dir, **lineage},
            )

        return self._model_versions(job_name).ensure(write, fingerprint)

    def _by_month(self, buckets: int | None) -> Dataset:
        suffix = f"_{buckets}_buckets" if buckets else ""
        return self.lake.dataset(f"processed/trips_by_month{suffix}")

    def _table(
        self,
        relative_path: str,
        layout: TableLayout,
        build_fn: Callable[[], DataFrame],
        fingerprint: str,
    ) -> Stage:
        version_dir = self.lake.dataset(relative_path).ensure(
            lambda output_dir: write_table(
                build_fn(), self.lake.table(output_dir), output_dir, layout
            ),
            fingerprint,
        )
        return Stage(
            register_table(
                self.spark, self.lake.table(version_dir), version_dir, layout
            ),
            version_dir,
        )
