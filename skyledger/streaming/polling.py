"""Poll the weather service repeatedly and load the responses into the weather dimension."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skyledger.operators.joins import lookup
from skyledger.plans.loads import load_weather
from skyledger.plans.sync import log_run
from skyledger.sources.weather import ASSUMED_VISIBILITY, decode_responses
from skyledger.sources.weather_polls import POLL_SCHEMA, PollingConfig, read_polls
from skyledger.storage.files import Folder, read_parquet
from skyledger.storage.footers import read_footer_stats
from skyledger.storage.scratch import materialize
from skyledger.streaming.job import StreamJob
from skyledger.warehouse.schema import DIM_WEATHER, MEASURE_TYPES, WEATHER_COLUMNS
from skyledger.warehouse.store import Warehouse


@dataclass(frozen=True)
class PollReport:
    """Counts of stored polls, responses, unusable responses by outcome, and weather dimension rows."""

    polls: int
    answers: int
    unusable: dict[str, int]
    weather_members: int


class WeatherPollLoad(StreamJob):
    """Inserts new weather conditions from each batch of responses and logs the batch as a load run.

    Raw responses and the checkpoint are stored in the warehouse's `weather_polls` directory. Responses are
    written before they are decoded, and a batch that has been written is never requested again, even if
    the stream stopped before committing it. Existing dimension members and facts are not modified.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, f"{warehouse.path}/weather_polls")
        self.warehouse = warehouse
        self._answers = Folder(self.spark, f"{self.location}/answers")
        self._schema = StructType.fromDDL(POLL_SCHEMA)

    def poll(
        self, locations_df: DataFrame, config: PollingConfig, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume polling.

        `every` is a trigger interval such as "15 minutes". If omitted, run one batch of polls and stop.
        """
        return self.start(
            read_polls(locations_df, config, self._polls_done()), every=every
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"batch-{batch_id:010d}"
        if not self._answers.holds(batch_name):
            self._answers.publish_rows(batch_name, batch_df)
        stored_df = read_parquet(
            self.spark, self._schema, [self._answers.child(batch_name)]
        )
        log_run(self.warehouse, [load_weather(self.warehouse, stored_df)])

    def answers(self) -> DataFrame:
        """Return all stored raw responses."""
        return read_parquet(self.spark, self._schema, self._folders())

    def result(self) -> DataFrame:
        """Return each stored response with its `outcome` and, if valid, its weather dimension member."""
        raw_df = self.answers().select("airport_code", "poll_no", "status_code", "body")
        decoded_df = decode_responses(raw_df.withColumn("status", raw_df.status_code))
        visibility = F.when(F.col("outcome") == "ok", ASSUMED_VISIBILITY).cast(
            MEASURE_TYPES["visibility"]
        )
        readings_df = materialize(decoded_df.withColumn("visibility", visibility))
        joined_df = lookup(
            readings_df,
            self.warehouse.read(DIM_WEATHER),
            WEATHER_COLUMNS,
            "poll_no",
            null_safe=True,
        )
        response_columns = (
            "airport_code",
            "poll_no",
            F.col("status").alias("status_code"),
            "outcome",
        )
        return joined_df.select(*response_columns, "weather_key", *WEATHER_COLUMNS)

    def report(self) -> PollReport:
        """Return summary counts for all polls so far."""
        counts = dict(
            decode_responses(self.answers()).groupBy("outcome").count().collect()
        )
        unusable_counts = {
            outcome: count for outcome, count in counts.items() if outcome != "ok"
        }
        member_count = self.warehouse.count(DIM_WEATHER)
        return PollReport(
            self._polls_done(), sum(counts.values()), unusable_counts, member_count
        )

    def _polls_done(self) -> int:
        return (
            read_footer_stats(
                self.spark, self._schema["poll_no"], self._folders()
            ).highest
            or 0
        )

    def _folders(self) -> list[str]:
        return [self._answers.path] if self._answers.has_data() else []
