"""Entry points for the streaming jobs. Each replays full source tables in batches, restarting between them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.temporal import epoch_micros
from skyledger.sources.tables import Sources
from skyledger.storage.scratch import scratch_path
from skyledger.streaming import bookings, delays, feed, weather
from skyledger.streaming.job import StreamJob
from skyledger.streaming.replay import replay


def stream_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load feed files into the star schema as they arrive, and return the stored facts."""
    job = feed.FeedLoad(spark, scratch_path(spark, "warehouse"))
    return _replay(job, data_dir, "flight_feed").select(
        "flight_number",
        F.col("source_row").alias("src_order"),
        "date_key",
        "airline_code",
        "origin_code",
        "destination_code",
        "delay_minutes",
        "cancelled_flag",
        "weather_condition",
    )


def stream_airline_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily airline punctuality, with corrections superseding earlier records."""
    job = feed.AirlinePunctuality(spark, scratch_path(spark, "airline_punctuality"))
    return _replay(job, data_dir, "flight_feed")


def stream_weather_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated weather responses per airport in six-hour tumbling windows."""
    job = weather.WeatherWindows(spark, scratch_path(spark, "weather_windows"))
    return _replay(job, data_dir, "weather_responses")


def stream_latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each airport's current conditions."""
    job = weather.LatestWeather(spark, scratch_path(spark, "latest_weather"))
    return _replay(job, data_dir, "weather_responses")


def stream_bad_weather_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize fog, rain and thunderstorm readings into episodes per airport."""
    job = weather.BadWeatherEpisodes(spark, scratch_path(spark, "bad_weather"))
    return _replay(job, data_dir, "weather_responses")


def stream_passenger_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each flight's passenger count from the bookings stream."""
    flights_df = Sources.parquet(spark, data_dir).flights
    job = bookings.PassengerCounts(flights_df, scratch_path(spark, "passenger_counts"))
    return _replay(job, data_dir, "bookings")


def stream_daily_booking_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize daily booking totals after a one-day grace period, tracking late arrivals separately."""
    job = bookings.DailyBookingClose(spark, scratch_path(spark, "booking_close"))
    return _replay(job, data_dir, "bookings")


def stream_delay_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per flight and threshold when the reported delay crosses 15, 60 and 180 minutes."""
    job = delays.DelayEscalations(spark, scratch_path(spark, "delay_escalations"))
    return _replay(job, data_dir, "flight_delays")


def stream_delay_cancellation_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify cancellations by whether they were preceded by a delay report."""
    job = delays.CancellationWarnings(
        spark, scratch_path(spark, "cancellation_warnings")
    )
    return _replay(job, data_dir, "flight_cancellations", "flight_delays")


def _replay(job: StreamJob, data_dir: str, *tables: str) -> DataFrame:
    """Replay each table's rows through the job in insertion order."""
    insertion_order = {
        "flight_feed": F.col("src_order"),
        "weather_responses": F.col("response_id"),
        "bookings": F.col("booking_id"),
        "flight_cancellations": F.col("cancellation_id"),
        "flight_delays": epoch_micros(F.col("reported_at")),
    }
    order_by = {table: insertion_order[table] for table in tables}
    return replay(job, Sources.parquet(job.spark, data_dir), order_by)
