"""Run reports on a stored warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.plans.staging import FEED
from skyledger.reports import airlines, periods, routes, weather
from skyledger.warehouse.schema import DIM_AIRLINE, FACT_FLIGHT
from skyledger.warehouse.store import Warehouse
from skyledger.warehouse.views import get_flight_details

MAIN_REPORT = "airline_performance"

_FLIGHT_REPORTS = {
    "airline_monthly_trend": airlines.monthly_trend,
    "airline_delay_distribution": airlines.delay_distribution,
    "rolling_on_time_rate": airlines.rolling_on_time,
    "route_performance": routes.performance,
    "route_market_share": routes.market_share,
    "worst_routes_per_airline": routes.worst_per_airline,
    "airport_traffic": routes.airport_traffic,
    "calendar_rollup": periods.rollup,
}
_WEATHER_REPORTS = {
    "weather_delay_impact": weather.delay_impact,
    "weather_delay_correlation": weather.delay_correlation,
}
REPORT_NAMES = (MAIN_REPORT, *_FLIGHT_REPORTS, *_WEATHER_REPORTS)


def report(warehouse: Warehouse, name: str = MAIN_REPORT) -> DataFrame:
    """Run one of `REPORT_NAMES`. Weather reports use only feed facts, as no others have weather data."""
    warehouse.require()
    if name == MAIN_REPORT:
        return airlines.performance(
            warehouse.read(FACT_FLIGHT), warehouse.read(DIM_AIRLINE)
        )
    if name in _WEATHER_REPORTS:
        return _WEATHER_REPORTS[name](
            get_flight_details(warehouse).where(F.col("source") == FEED)
        )
    return _FLIGHT_REPORTS[name](get_flight_details(warehouse, weather=False))
