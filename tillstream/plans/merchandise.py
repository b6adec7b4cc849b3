"""Product sales, pricing and navigation analytics."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.analytics import navigation, products
from tillstream.plans.defaults import read_log


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by category, country, device and payment method, with all subtotals."""
    return products.sales_cube(read_log(spark, data_dir))


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per day and category."""
    return products.daily_bestsellers(read_log(spark, data_dir))


def product_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue, with running totals."""
    return products.revenue_pareto(read_log(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products bought in the same session, with confidence and lift."""
    return products.bought_together(read_log(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each product is purchased, removed or abandoned in the cart."""
    return products.cart_abandonment(read_log(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history with the units sold in each price period."""
    return products.price_history(read_log(spark, data_dir))


def product_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products using the graph of transitions between product views."""
    return navigation.navigation_rank(read_log(spark, data_dir))


def purchase_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that browsing from a product's page ends in a purchase."""
    return navigation.purchase_reach(read_log(spark, data_dir))
