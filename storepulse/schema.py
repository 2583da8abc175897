"""Order schemas and table names."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

ORDER_SCHEMA = StructType(
    [
        StructField("order_id", LongType()),
        StructField("order_time", StringType()),
        StructField("store_id", StringType()),
        StructField("region", StringType()),
        StructField("sales_amount", DoubleType()),
        StructField("quantity", IntegerType()),
        StructField("temperature", DoubleType()),
        StructField("anomaly_flag", IntegerType()),
        StructField("anomaly_type", StringType()),
    ]
)
DELIVERY_SCHEMA = StructType(
    [
        *ORDER_SCHEMA,
        StructField("device_id", StringType()),
        StructField("delivery_no", IntegerType()),
    ]
)
ORDER_COLUMNS = ORDER_SCHEMA.fieldNames()
SILVER_COLUMNS = [*ORDER_COLUMNS, "is_temp_anomaly"]

# The seven tables written by a full refresh, named as layer.table.
BRONZE = "bronze.bronze"
SILVER = "silver.retail_cleaned"
MONTHLY_SALES = "gold.monthly_sales"
ANOMALY_TREND = "gold.anomaly_trend"
ANOMALY_IMPACT = "gold.anomaly_impact"
STORE_PERFORMANCE = "gold.store_performance"
WEIGHTED_AVG_SALES = "gold.weighted_avg_sales_vs_anomalies"
