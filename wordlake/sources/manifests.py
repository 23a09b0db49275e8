"""Dataset manifests: which published files are trace CSVs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Only the paths read from a manifest document; ``id`` stays text as written.
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField(
            "data",
            T.StructType(
                [
                    T.StructField(
                        "latestVersion",
                        T.StructType(
                            [
                                T.StructField(
                                    "files",
                                    T.ArrayType(
                                        T.StructType(
                                            [
                                                T.StructField(
                                                    "dataFile",
                                                    T.StructType(
                                                        [
                                                            T.StructField("id", T.StringType()),
                                                            T.StructField("filename", T.StringType()),
                                                        ]
                                                    ),
                                                )
                                            ]
                                        )
                                    ),
                                )
                            ]
                        ),
                    )
                ]
            ),
        )
    ]
)


def manifest_file_ids(manifests: DataFrame, suffix: str = ".csv.gz") -> DataFrame:
    """One row per listed data file whose name ends with ``suffix`` (case-sensitive).

    NULL or truncated bodies and absent or empty file lists give no row.
    """
    doc = F.from_json("body", MANIFEST_SCHEMA, {"mode": "PERMISSIVE"})
    files = manifests.select(
        "manifest_id", "dataset_doi", F.explode(doc["data"]["latestVersion"]["files"]).alias("f")
    )
    return files.select(
        "manifest_id",
        "dataset_doi",
        F.col("f.dataFile.id").alias("file_id"),
        F.col("f.dataFile.filename").alias("filename"),
    ).where(F.col("filename").endswith(suffix))
