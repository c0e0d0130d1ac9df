"""An outbox that publishes messages and their rows to other systems, atomically and in order."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.schema import empty_frame
from tillhouse.storage import Metadata, Storage

_ENTRY_COLUMN = "entry_no"
# Readers of the JSON files skip directories whose names start with an underscore.
_ROWS_DIR = "_rows"

# Builds the message from the stored rows and their count.
SummaryFn = Callable[[DataFrame, int], DataFrame]


class Outbox:
    """Numbered messages at ``<path>/entry_no=N/*.json``, each with Parquet data in ``_rows``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        message_schema: StructType,
        rows: StructType,
    ):
        self.spark = spark
        self.storage = Storage(spark, path)
        self._message_schema = message_schema
        self._rows_schema = rows

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if the outbox is empty."""
        return max(self.storage.numbered(self.storage.root, _ENTRY_COLUMN), default=0)

    def last_note(self) -> Metadata:
        """Return the latest entry's metadata, or an empty dict if the outbox is empty."""
        last_entry_no = self.last_number()
        return (
            self.storage.read_note(self._folder(last_entry_no)) if last_entry_no else {}
        )

    def add(self, rows: DataFrame, summarize: SummaryFn, metadata: Metadata) -> int:
        """Publish ``rows`` and their summary message as the next entry; return its number."""
        entry_no = self.last_number() + 1
        staging_dir = self.storage.staging_folder()
        observation = Observation()
        rows.observe(observation, F.count("*").alias("rows")).write.parquet(
            f"{staging_dir}/{_ROWS_DIR}"
        )
        summarize(self._rows_in(staging_dir), observation.get["rows"]).write.mode(
            "append"
        ).json(staging_dir)
        self.storage.publish(staging_dir, self._folder(entry_no), metadata)
        return entry_no

    def message(self, entry_no: int) -> DataFrame:
        """Read an entry's message; the result is empty if there was nothing to report."""
        return self.spark.read.schema(self._message_schema).json(self._folder(entry_no))

    def rows(self, entry_no: int) -> DataFrame:
        """Read all rows stored with an entry; the result is empty for entry 0."""
        if not entry_no:
            return empty_frame(self.spark, self._rows_schema)
        return self._rows_in(self._folder(entry_no))

    def rows_folder(self, entry_no: int) -> str:
        """Return the qualified path of an entry's rows, for downstream consumers."""
        return self.storage.qualified(f"{self._folder(entry_no)}/{_ROWS_DIR}")

    def _rows_in(self, entry_dir: str) -> DataFrame:
        return self.spark.read.schema(self._rows_schema).parquet(
            f"{entry_dir}/{_ROWS_DIR}/*.parquet"
        )

    def _folder(self, entry_no: int) -> str:
        return f"{self.storage.root}/{_ENTRY_COLUMN}={entry_no}"
