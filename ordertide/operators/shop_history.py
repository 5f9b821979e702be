"""Order messages from the tables of an existing shop database.

The database has numbered orders, customers and parts, and lines that point to both. Its
numbers become the identifiers of the order stream. Popular parts and busy customers are joined
by broadcast, and an order's lines are numbered and gathered under one partitioning by order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions import customer_key, email_for, order_key, product_key
from ordertide.functions.money import CENTS
from ordertide.operators.assemble import nest_items, order_events, price_lines
from ordertide.operators.joins import join_dimension

CURRENCY = "EUR"
#: The database's order states, as the order stream names them.
STATUSES = {"O": "placed", "F": "paid", "P": "cancelled"}


def _known(number: Column, text: Column) -> Column:
    return F.when(number.isNotNull(), text)


def complete_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Orders that have a customer and a date, and the others, which can't become messages."""
    complete = F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull()
    return orders.where(complete), orders.where(~complete)


def history_lines(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Lines with their product's fields. item_pos follows line number, part and quantity, nulls last.

    Repeated lines stay. A quantity that is no whole number is null, and so is the price of an unknown part.
    """
    lines = lineitem.select("l_orderkey", F.col("l_partkey").alias("p_partkey"), "l_linenumber", "l_quantity")
    products = part.select("p_partkey", "p_name", "p_type", "p_retailprice")
    place = Window.partitionBy("order_id").orderBy(
        *[F.col(c).asc_nulls_last() for c in ("l_linenumber", "p_partkey", "l_quantity")]
    )
    whole = F.col("l_quantity") == F.floor("l_quantity")
    return join_dimension(lines, products, "p_partkey").withColumnRenamed("l_orderkey", "order_id").select(
        "order_id",
        F.row_number().over(place).alias("item_pos"),
        _known(F.col("p_partkey"), product_key(F.col("p_partkey"))).alias("product_id"),
        F.col("p_name").alias("product_name"),
        F.col("p_type").alias("category"),
        F.when(whole, F.col("l_quantity").try_cast("int")).alias("quantity"),
        F.col("p_retailprice").cast("double").alias("unit_price"),
    )


def history_events(
    orders: DataFrame, customer: DataFrame, nation: DataFrame, lineitem: DataFrame, part: DataFrame
) -> DataFrame:
    """One nested order event per order, which must have a customer and a date (see complete_orders).

    An order of an unknown customer keeps the customer's number and address. Lines without a
    price or quantity add nothing to the total. What the database doesn't record is null.
    """
    people = customer.join(nation, F.col("c_nationkey") == F.col("n_nationkey"), "left").select(
        F.col("c_custkey").alias("o_custkey"), "c_name", "n_name"
    )
    headers = orders.select("o_orderkey", "o_custkey", "o_orderstatus", F.col("o_orderdate").cast("timestamp").alias("created_at"))
    nothing = F.lit(None).cast("string")
    lines = nest_items(price_lines(history_lines(lineitem, part))).withColumnRenamed("order_id", "o_orderkey")
    status = F.coalesce(*[F.when(F.col("o_orderstatus") == code, name) for code, name in STATUSES.items()])
    return order_events(
        join_dimension(headers, people, "o_custkey").join(lines, "o_orderkey", "left").select(
            order_key(F.col("created_at"), F.col("o_orderkey")).alias("order_id"),
            "created_at",
            F.lit(CURRENCY).alias("currency"),
            status.alias("status"),
            nothing.alias("channel"),
            nothing.alias("payment_method"),
            F.struct(
                customer_key(F.col("o_custkey")).alias("customer_id"),
                F.col("c_name").alias("full_name"),
                email_for(F.col("o_custkey")).alias("email"),
                F.col("n_name").alias("country"),
                nothing.alias("device"),
                nothing.alias("segment"),
                F.lit(None).cast("int").alias("age"),
            ).alias("customer"),
            "items",
            F.coalesce("total_amount", F.lit(0).cast(CENTS)).alias("total_amount"),
        )
    )
