"""The order mart over a folder of raw tables, and the model-building jobs.

``Mart`` builds every clean table, dimension and fact lazily from one
source folder. Nothing is cached or collected: each property is a
DataFrame plan, and a job that uses the same fact twice lets Spark reuse the
shared exchange.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, star
from ..sources.tables import read_raw


CALENDAR_START_KEY = "spark.ordermart.calendar.start"
CALENDAR_END_KEY = "spark.ordermart.calendar.end"


class Mart:
    """Clean tables, dimensions and facts built from one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str,
                 calendar_start: dt.date | str | None = None,
                 calendar_end: dt.date | str | None = None):
        """Calendar bounds default to the session settings
        ``spark.ordermart.calendar.start`` / ``.end`` (ISO dates), else
        2016-01-01 to 2018-12-31."""
        self.spark = spark
        self.source_dir = source_dir
        self.calendar_start = star._date(
            calendar_start or spark.conf.get(CALENDAR_START_KEY, None) or star.CALENDAR_START)
        self.calendar_end = star._date(
            calendar_end or spark.conf.get(CALENDAR_END_KEY, None) or star.CALENDAR_END)
        if self.calendar_end < self.calendar_start:
            raise ValueError("the calendar ends before it starts")

    def raw(self, table: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, table)

    # clean tables
    @cached_property
    def clean_orders(self) -> DataFrame:
        return cleaning.clean_orders(self.raw("order_headers"))

    @cached_property
    def clean_items(self) -> DataFrame:
        return cleaning.clean_order_items(self.raw("order_items"))

    @cached_property
    def clean_reviews(self) -> DataFrame:
        return cleaning.clean_order_reviews(self.raw("order_reviews"))

    @cached_property
    def clean_products(self) -> DataFrame:
        return cleaning.clean_products(self.raw("products"))

    def clean(self) -> dict[str, DataFrame]:
        return {
            "order_headers": self.clean_orders,
            "customers": self.raw("customers"),
            "sellers": self.raw("sellers"),
            "products": self.clean_products,
            "category_translation": self.raw("category_translation"),
            "order_items": self.clean_items,
            "order_payments": self.raw("order_payments"),
            "order_reviews": self.clean_reviews,
        }

    # dimensions
    @cached_property
    def dim_customers(self) -> DataFrame:
        return star.dim_customers(self.raw("customers"))

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return star.dim_sellers(self.raw("sellers"))

    @cached_property
    def dim_products(self) -> DataFrame:
        return star.dim_products(self.clean_products, self.raw("category_translation"))

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.spark, self.calendar_start, self.calendar_end)

    # facts
    @cached_property
    def fact_order_items(self) -> DataFrame:
        return star.fact_order_items(self.clean_items, self.clean_orders)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return star.fact_orders(self.clean_orders, self.raw("order_payments"),
                                self.raw("order_reviews"))

    @cached_property
    def fact_orders_labelled(self) -> DataFrame:
        return star.with_labels(self.fact_orders)

    def in_calendar(self, date_col: str = "order_date_key"):
        """Predicate: the date lies in the calendar (a fact row reaches dim_date)."""
        c = F.col(date_col)
        return c.between(F.lit(self.calendar_start), F.lit(self.calendar_end))


# Jobs over a source folder: each returns the DataFrame it describes.

def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw order row with parsed times and the four added columns."""
    return Mart(spark, source_dir).clean_orders


def clean_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw item row with a parsed shipping limit time."""
    return Mart(spark, source_dir).clean_items


def clean_order_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw review row with parsed times and the shared-review-id mark."""
    return Mart(spark, source_dir).clean_reviews


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product row with the zero-weight and missing-category flags."""
    return Mart(spark, source_dir).clean_products


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per customer id: the person, zip prefix, city, state and map label."""
    return Mart(spark, source_dir).dim_customers


def dim_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per seller: zip prefix, city and state."""
    return Mart(spark, source_dir).dim_sellers


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with the English category ('unknown' when missing or untranslated),
    sizes and flags."""
    return Mart(spark, source_dir).dim_products


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar: one row per day between the calendar bounds, with its labels."""
    return Mart(spark, source_dir).dim_date


def fact_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items of known orders with customer, purchase date and item total."""
    return Mart(spark, source_dir).fact_order_items


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order with clean columns, date key, payment totals and review means."""
    return Mart(spark, source_dir).fact_orders


def payments_by_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total paid and payment rows per order id."""
    return star.payments_by_order(read_raw(spark, source_dir, "order_payments"))


def reviews_by_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean review score and review rows per order id."""
    return star.reviews_by_order(read_raw(spark, source_dir, "order_reviews"))


def order_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order: promised days, whole review score, speed bucket and its sort key."""
    return star.order_labels(Mart(spark, source_dir).fact_orders)


class PublishedMart(Mart):
    """A mart whose dimensions and facts are read from a published model
    folder (see ``pipeline.publish_model``) instead of being rebuilt from the
    raw tables. Jobs over it reuse the stored facts, and date filters prune
    the facts' date partitions."""

    def __init__(self, spark: SparkSession, source_dir: str, model_dir: str, **kw):
        super().__init__(spark, source_dir, **kw)
        self.model_dir = model_dir

    def _stored(self, name: str, like: DataFrame) -> DataFrame:
        path = f"{self.model_dir.rstrip('/')}/{name}"
        return self.spark.read.schema(like.schema).parquet(path).select(*like.columns)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return self._stored("dim_customers", super().dim_customers)

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return self._stored("dim_sellers", super().dim_sellers)

    @cached_property
    def dim_products(self) -> DataFrame:
        return self._stored("dim_products", super().dim_products)

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._stored("dim_date", super().dim_date)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return self._stored("fact_order_items", super().fact_order_items)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self._stored("fact_orders", super().fact_orders)
