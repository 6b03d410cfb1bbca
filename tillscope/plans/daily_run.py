"""The daily job: land purchases and reviews, classify the reviews and publish customer metrics.

    extract purchases ---------------------+
                                           +--> insert into the warehouse, or export and report
    land reviews --> classify reviews -----+

Every stage is idempotent: it either overwrites its output or inserts only the missing rows.
"""

import logging
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame

from tillscope.analytics.classifier import DEFAULT_RUN_ID, Classifier, classify_reviews
from tillscope.analytics.dashboard import dashboard
from tillscope.analytics.metrics import behaviour_metrics
from tillscope.filesystem import Location
from tillscope.plans.lake import Lake, PurchaseSource
from tillscope.plans.ledger import RunLedger
from tillscope.schemas import METRICS_SCHEMA
from tillscope.scratch import make_unique_name
from tillscope.session import settings, run_concurrently
from tillscope.sinks.files import is_complete, replace_csv, require_disjoint_paths
from tillscope.sinks.warehouse import WarehouseTable
from tillscope.sources.csv_files import read_csv
from tillscope.sources.tables import read_parquet

_log = logging.getLogger(__name__)

_FAIL_ON_OVERFLOW = {"spark.sql.ansi.enabled": "true"}


class DailyRun:
    """A single run of the daily pipeline on the data lake at ``lake_root``.

    With ``resume``, the run continues from where the last attempt with the same run ID stopped.
    Otherwise every stage is rerun. ``classifier`` defaults to the keyword-based classifier.
    """

    def __init__(
        self,
        purchases: PurchaseSource,
        reviews: DataFrame,
        lake_root: str,
        run_id: str = DEFAULT_RUN_ID,
        resume: bool = False,
        classifier: Classifier = classify_reviews,
    ):
        self.spark = reviews.sparkSession
        self.purchases = purchases
        self.reviews = reviews
        self.run_id = run_id
        self.resume = resume
        self.classifier = classifier
        self.lake = Lake(self.spark, lake_root)
        self.ledger = RunLedger(self.lake.root / "_runs", run_id, resume)

    def load_warehouse(self, target: WarehouseTable) -> DataFrame:
        """Insert new customers into ``target``, leave existing rows unchanged and return the table.

        With ``resume``, new rows are staged under the table root until the insert is recorded in
        the ledger, so a restart can retry the insert without recomputing the metrics.
        """
        with settings(self.spark, _FAIL_ON_OVERFLOW), ExitStack() as cleanup_stack:
            self._fill_lake()
            self.run_stage(
                "insert_metrics", lambda: self._insert(target, cleanup_stack)
            )
        return target.read()

    def export_dashboard(self, export_path: str) -> DataFrame:
        """Overwrite the metrics CSV export and return the dashboard computed from it."""
        for folder in self.lake.folders:
            require_disjoint_paths(folder, Location(self.spark, export_path))
        with settings(self.spark, _FAIL_ON_OVERFLOW):
            self._fill_lake()
            self.run_stage(
                "export_metrics", lambda: replace_csv(self._metrics(), export_path)
            )
        return dashboard(read_csv(self.spark, export_path, METRICS_SCHEMA))

    def run_stage(self, stage: str, stage_fn: Callable[[], None]) -> None:
        """Run a stage unless it has already finished, and record it only after it succeeds."""
        if self.ledger.is_finished(stage):
            _log.info("run %s: reusing %s", self.run_id, stage)
            return
        stage_fn()
        self.ledger.record(stage)
        _log.info("run %s: finished %s", self.run_id, stage)

    def _fill_lake(self) -> None:
        run_concurrently(self.spark, self._purchase_branch, self._review_branch)

    def _purchase_branch(self) -> None:
        self.run_stage(
            "extract_purchases", lambda: self.lake.extract_purchases(self.purchases)
        )

    def _review_branch(self) -> None:
        self.run_stage("land_reviews", lambda: self.lake.land_reviews(self.reviews))
        self.run_stage("classify_reviews", self._classify)

    def _classify(self) -> None:
        self.lake.store_clean_reviews(
            self.classifier(self.lake.read_reviews(), self.run_id)
        )

    def _insert(self, target: WarehouseTable, cleanup_stack: ExitStack) -> None:
        # Stage in a non-hidden folder under the table root so that the erasure job also covers
        # data left behind by an interrupted run.
        keys = ["customer_id"]
        prefix = f"pending_{self.ledger.attempt}"
        pending_folders = (
            target.root / name
            for name in target.root.children()
            if name.startswith(prefix)
        )
        if staged := next(filter(is_complete, pending_folders), None):
            target.insert_absent(
                read_parquet(self.spark, METRICS_SCHEMA, staged.path), keys
            )
            _log.warning(
                "finished an earlier insert; %s is no longer needed", staged.path
            )
        elif self.resume:
            staging_folder = target.root.temporary_child(
                make_unique_name(prefix), keep_on_failure=True
            )
            target.insert_absent(
                self._metrics(), keys, cleanup_stack.enter_context(staging_folder)
            )
        else:
            target.insert_absent(self._metrics(), keys)

    def _metrics(self) -> DataFrame:
        return behaviour_metrics(
            self.lake.read_purchases(), self.lake.read_clean_reviews()
        )
