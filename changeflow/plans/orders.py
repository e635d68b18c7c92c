"""Order jobs: facts with first-order flags, totals by area, widened order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.json import field, number_value, scalar_text
from changeflow.operators import envelopes as E
from changeflow.operators.binding import bind_area
from changeflow.operators.current import current_fields, image_field
from changeflow.operators.dimension import stored_rows
from changeflow.operators.orders import CUSTOMER, area_names_as_ordered, first_orders, totals_by_area
from changeflow.plans import PROVINCE_TABLE, change_log
from changeflow.plans.dimension import area_hierarchy_paths
from changeflow.session import new_output_dir
from changeflow.sinks.files import write_table
from changeflow.sinks.keyed_table import KeyedTable
from changeflow.sources.tables import read_table, table_path
from changeflow.sources.topics import read_log

ORDER_TOPIC = "ods_order_warn"
ORDER_TABLE = "order_warn"
LINE_TOPIC = "ods_order_detail"
PRODUCT_TOPIC = "ods_sku_warn"
AMOUNT = "decimal(38,9)"
FACT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("province_id", T.StringType()),
        T.StructField("create_time", T.StringType()),
        T.StructField("total_amount", T.DecimalType(38, 9)),
        T.StructField("area_name", T.StringType()),
        T.StructField("first_order", T.BooleanType()),
    ]
)
FACT_COLUMNS = FACT_SCHEMA.fieldNames()


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current row of every order, with its source position."""
    fields = {name: scalar_text(image_field(name)) for name in ("user_id", "province_id", "create_time")}
    fields["total_amount"] = number_value(image_field("total_amount"), AMOUNT)
    records = read_log(spark, table_path(data_dir, "ods_log")).where(F.col("topic") == ORDER_TOPIC)
    return current_fields(records, fields).drop("topic").withColumnRenamed("row_id", "order_id")


class OrderFacts:
    """Order facts and the users known as customers, two tables that one batch updates.

    Facts are written first, then users. A user's row names the batch that
    made them a customer, and a batch looks only at what earlier batches
    knew; so a batch that stopped anywhere can run again and gives every
    order the flag it had, or would have had.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        order = ["_offset", "_partition"]
        self.facts = KeyedTable(spark, f"{root}/facts", keys=["order_id"], order=order, values=FACT_COLUMNS[1:])
        self.users = KeyedTable(spark, f"{root}/users", keys=["user_id"], order=["since_batch"], values=["if_consumerd"])

    def start_from(self, user_status: DataFrame) -> None:
        """Take over the stored user flags, unless users are held already."""
        if self.users.version() == 0:
            self.users.upsert(user_status.where("user_id is not null").select("user_id", "if_consumerd", F.lit(-1).cast("bigint").alias("since_batch")))

    def load(self, orders: DataFrame, areas: DataFrame, batch_id: int) -> None:
        """Add or replace the facts of ``orders``, then make their users customers.

        An order loaded before keeps its flag. ``orders`` has one row per
        ``order_id``; it is read several times, so it should be stored.
        """
        users = self.users.read()
        known = orders.select("user_id").where("false") if users is None else users.where((F.col("if_consumerd") == CUSTOMER) & (F.col("since_batch") < batch_id))
        first = first_orders(orders, known).withColumn("_first", F.lit(True))
        facts = orders.join(areas.select(F.col("ID").alias("province_id"), F.col("NAME").alias("area_name")), "province_id", "left").join(first, "order_id", "left")
        flag = F.when(F.col("user_id").isNotNull(), F.coalesce("_first", F.lit(False)))
        loaded = self.facts.read()
        if loaded is not None:
            facts = facts.join(loaded.select("order_id", F.col("first_order").alias("_loaded"), F.col("user_id").alias("_user")), "order_id", "left")
            flag = F.when(F.col("user_id") == F.col("_user"), F.coalesce("_loaded", flag)).otherwise(flag)
        self.facts.upsert(facts.withColumn("first_order", flag).select(*FACT_COLUMNS, "_offset", "_partition"))
        new = orders.select("user_id").where("user_id is not null").distinct().join(known.select("user_id"), "user_id", "left_anti")
        self.users.upsert(new.select("user_id", F.lit(CUSTOMER).alias("if_consumerd"), F.lit(batch_id).cast("bigint").alias("since_batch")))


def load_order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every order as a fact with its area's name and whether it was its user's first."""
    out = new_output_dir(spark, "load_order_facts")
    orders = write_table(current_orders(spark, data_dir), f"{out}/orders")
    tables = OrderFacts(spark, out)
    tables.start_from(read_table(spark, data_dir, "user_status"))
    tables.load(orders, read_table(spark, data_dir, "dim_province"), batch_id=0)
    return tables.facts.read_or_empty(FACT_SCHEMA)


def order_totals_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and exact amount of every area, with those of all areas below it."""
    areas = read_table(spark, data_dir, "dim_province").select("ID", "NAME", "CODE")
    return totals_by_area(current_orders(spark, data_dir), areas, area_hierarchy_paths(spark, data_dir).select("ID", "ancestors"))


def widen_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with its product's group, brand and category names.

    The lookups meet at the product, of which there are few beside order
    lines; lines are joined once, to the widened products. All topics are
    parsed in one pass.
    """
    texts = ["order_id", "sku_id", "sku_name", "spu_id", "tm_id", "category3_id", "spu_name", "tm_name", "name"]
    fields = {name: scalar_text(image_field(name)) for name in texts}
    whole = number_value(image_field("sku_num"), "decimal(38,18)")
    fields["sku_num"] = F.when(whole == F.floor(whole), whole.try_cast("bigint"))
    fields["order_price"] = number_value(image_field("order_price"), AMOUNT)
    lookups = {"spu_id": ("ods_spu_warn", "spu_name", "spu_name"), "tm_id": ("ods_base_trademark", "tm_name", "tm_name"), "category3_id": ("ods_base_category3", "name", "category3_name")}
    topics = [LINE_TOPIC, PRODUCT_TOPIC, *(topic for topic, _, _ in lookups.values())]
    records = read_log(spark, table_path(data_dir, "ods_log")).where(F.col("topic").isin(topics))
    out = new_output_dir(spark, "widen_order_lines")
    found = current_fields(records, fields)
    found.write.partitionBy("topic").parquet(f"{out}/current")
    current = spark.read.schema(found.schema).parquet(f"{out}/current")

    products = current.where(F.col("topic") == PRODUCT_TOPIC).select(F.col("row_id").alias("sku_id"), *lookups)
    for key, (topic, name, alias) in lookups.items():
        names = current.where(F.col("topic") == topic).select(F.col("row_id").alias(key), F.col(name).alias(alias))
        products = products.join(names, key, "left")
    lines = current.where(F.col("topic") == LINE_TOPIC).select(F.col("row_id").alias("line_id"), "order_id", "sku_id", "sku_name", "sku_num", "order_price")
    widened = lines.join(products.drop(*lookups), "sku_id", "left")
    columns = ["line_id", "order_id", "sku_id", "sku_name", "sku_num", "order_price", "spu_name", "tm_name", "category3_name"]
    return write_table(widened.select(*columns), f"{out}/lines")


def order_areas_as_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with the name its area had when the order was placed.

    The first change to an order, by offset, places it. Area changes apply
    as in ``province_dimension_as_of``. The topic is parsed once, and the few
    columns that either side needs are written in between.
    """
    parsed = E.parse_envelopes(change_log(spark, data_dir))
    is_area = ~E.is_rejected() & E.has_fields() & E.table_is([PROVINCE_TABLE])
    is_order = E.table_is([ORDER_TABLE])
    changes = parsed.where(is_area | is_order).select(
        is_order.alias("is_order"), "offset", "partition", "timestamp", *bind_area(E.forwarded_fields())[:2],
        E.row_id(F.col("_data")).alias("order_id"), scalar_text(field(F.col("_data"), "province_id")).alias("province_id"),
    )
    changes = write_table(changes, new_output_dir(spark, "order_areas_as_ordered"))
    first = F.min_by(F.struct("timestamp", "province_id"), F.struct("offset", "partition")).alias("first")
    orders = changes.where("is_order and order_id is not null").groupBy("order_id").agg(first)
    placed = orders.select("order_id", F.col("first.timestamp").alias("ordered_at"), "first.province_id")
    versions = changes.where("not is_order").select("ID", "NAME", F.col("offset").alias("_offset"), F.col("partition").alias("_partition"), F.col("timestamp").alias("changed_at"))
    stored = stored_rows(read_table(spark, data_dir, "dim_province")).select("ID", "NAME", "_offset", "_partition", F.lit(None).cast("timestamp").alias("changed_at"))
    return area_names_as_ordered(placed, stored.unionByName(versions)).select("order_id", "ordered_at", "province_id", "area_name")
