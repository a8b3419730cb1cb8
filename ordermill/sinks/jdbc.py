"""Bulk load into a relational table: parallel staging write, then one commit.

Tasks write their partitions into a fresh staging table through Spark's JDBC
writer in batches. One ``INSERT ... SELECT`` moves the staged rows into the
target inside a single transaction, so readers see all rows or none. Nulls
stay null and decimals keep their scale, since the staging table takes the
DataFrame's column types. The staging table is made by this call and dropped
by it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def write_jdbc_staged(df: DataFrame, url: str, table: str, properties: dict[str, str], *,
                      num_partitions: int = 8, batch_size: int = 10000) -> int:
    """Load ``df``'s columns into the existing table ``table``; returns rows loaded."""
    spark = df.sparkSession
    staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
    props = {**properties, "batchsize": str(batch_size), "numPartitions": str(num_partitions)}
    df.write.jdbc(url, staging, mode="errorifexists", properties=props)
    jvm = spark._jvm
    info = jvm.java.util.Properties()
    for k, v in properties.items():
        info.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        cols = ", ".join(f'"{c}"' for c in df.columns)
        loaded = stmt.executeUpdate(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}")
        conn.commit()
        conn.setAutoCommit(True)
        stmt.executeUpdate(f"DROP TABLE {staging}")
        return int(loaded)
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
