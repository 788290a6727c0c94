"""Entry points that run the models on an export folder. Default cutoffs leave holdout data for evaluation."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from stayline.functions.times import Period
from stayline.models import cancellations, demand, members, recommendations, survival
from stayline.sources.exports import REPORT_DATE, Exports

RISK_CUTOFF = datetime(2025, 5, 1)
RECOMMENDATION_CUTOFF = datetime(2025, 6, 1)
FIRST_FORECAST_DAY = date(2025, 8, 27)
SPEND_PERIOD = Period(datetime(2025, 3, 1), datetime(2025, 9, 1))


def cancellation_risk(
    spark: SparkSession, folder: str, learn_before: datetime = RISK_CUTOFF
) -> DataFrame:
    """Score the cancellation risk of room bookings starting on or after the cutoff."""
    return cancellations.cancellation_risk(Exports(spark, folder), learn_before)


def service_demand_forecast(
    spark: SparkSession, folder: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Forecast 14 days of bookings per service."""
    return demand.service_demand_forecast(Exports(spark, folder), first_day)


def service_recommendations(
    spark: SparkSession, folder: str, learn_before: datetime = RECOMMENDATION_CUTOFF
) -> DataFrame:
    """Recommend five new services to each member."""
    return recommendations.service_recommendations(Exports(spark, folder), learn_before)


def member_behaviour_clusters(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """Cluster members into four behavioural segments."""
    return members.member_behaviour_clusters(Exports(spark, folder), as_of)


def member_spend_forecast(
    spark: SparkSession, folder: str, period: Period = SPEND_PERIOD
) -> DataFrame:
    """Predict each member's spend over six months."""
    return members.member_spend_forecast(Exports(spark, folder), period)


def time_to_cancellation(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """Estimate the time from booking to cancellation for each room type."""
    return survival.time_to_cancellation(Exports(spark, folder), as_of)


def expected_arrivals(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_DATE
) -> DataFrame:
    """Estimate how many confirmed room bookings in the next 30 days will reach their start date without being cancelled."""
    return survival.expected_arrivals(Exports(spark, folder), as_of)
