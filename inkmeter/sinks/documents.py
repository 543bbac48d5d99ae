"""Per-site report documents, stored as ``site=FOLDER/report.FORMAT`` under the report period's directory.

``FOLDER`` is the site's :func:`~inkmeter.functions.text.site_folder`. The format, such as ``html`` or ``eml``, is both
the file extension and the name of the content column.
"""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from inkmeter.functions.text import site_folder
from inkmeter.keys import SITE
from inkmeter.sinks.folders import replacing_folder, replacing_partitions
from inkmeter.sources.tables import create_empty_df
from inkmeter.storage import list_paths, rename

MAX_CONCURRENT_RENAMES = 16


def write_report_documents(
    documents: DataFrame, folder: str, file_format: str, keep_other_sites: bool = False
) -> None:
    """Write each site's document as a single UTF-8 file.

    Replaces all existing documents for the period or, with ``keep_other_sites``, only those of the given sites.
    Existing documents stay in place until all new ones are written.
    """
    spark = documents.sparkSession
    staged_write = (
        replacing_partitions(spark, folder, ["site"])
        if keep_other_sites
        else replacing_folder(spark, folder)
    )

    def rename_part_file(part_path: str) -> None:
        rename(spark, part_path, f"{part_path.rpartition('/')[0]}/report.{file_format}")

    with staged_write as staging_path, ThreadPoolExecutor(
        MAX_CONCURRENT_RENAMES
    ) as pool:
        documents.select(
            site_folder(SITE).alias("site"), file_format
        ).write.partitionBy("site").text(staging_path)
        list(
            pool.map(
                rename_part_file, list_paths(spark, f"{staging_path}/site=*/part-*")
            )
        )


def read_report_documents(sites: DataFrame, folder: str, file_format: str) -> DataFrame:
    """Join ``sites`` to the content of their saved documents for one period, dropping sites without one."""
    spark = sites.sparkSession
    schema = f"{file_format} string, site string"
    file_name = f"report.{file_format}"
    if list_paths(spark, f"{folder}/site=*/{file_name}"):
        documents = spark.read.schema(schema).text(
            folder, wholetext=True, pathGlobFilter=file_name
        )
    else:
        documents = create_empty_df(spark, schema)
    return (
        sites.withColumn("site", site_folder(SITE)).join(documents, "site").drop("site")
    )
