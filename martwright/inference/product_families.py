"""Group product ids that refer to the same product into families."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.model import LANDING, PRODUCT
from martwright.operators.components import find_connected_components, link_to_min_node
from martwright.operators.joins import lookup
from martwright.sources.snapshots import materialize
from martwright.sources.warehouse import Warehouse


def build_product_families(listings_df: DataFrame) -> DataFrame:
    """Group ids that ever shared a name into connected components, across renames and relistings.

    ``listings_df`` has the columns ``product_id`` and ``product_name``. ``family_id`` is the
    smallest product id in the component.
    """
    names_df = materialize(
        listings_df.selectExpr(
            "trim(product_id) AS product_id", "trim(product_name) AS product_name"
        )
        .filter("product_id != ''")
        .distinct(),
        "product-names",
    )
    valid_names_df = names_df.filter("product_name != ''")
    components_df = find_connected_components(
        link_to_min_node(valid_names_df, "product_id", "product_name")
    )
    members_df = (
        names_df.select("product_id")
        .distinct()
        .join(
            components_df.withColumnRenamed("node", "product_id"), "product_id", "left"
        )
        .selectExpr("product_id", "coalesce(anchor, product_id) AS family_id")
    )
    non_root_counts_df = components_df.groupBy(F.expr("anchor AS family_id")).count()
    return lookup(members_df, non_root_counts_df, "family_id").selectExpr(
        "product_id", "family_id", "1 + coalesce(count, 0) AS family_size"
    )


def link_product_identities(spark: SparkSession, source: str) -> DataFrame:
    """Assign a family to every product id in the dimension history or the landing table."""
    warehouse = Warehouse(spark, source)
    history_df = warehouse.dimension(PRODUCT).select(*PRODUCT.attributes)
    return build_product_families(
        history_df.union(warehouse.read(LANDING).select(*PRODUCT.attributes))
    )
