"""File utilities that work on any file system that Spark supports."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from fleetloom.schemas import Columns, to_ddl


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file under the folder as one row with its path (``file``) and full ``text``."""
    files_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    return files_df.selectExpr("_metadata.file_path AS file", "value AS text")


def stream_parquet(
    spark: SparkSession,
    path: str,
    columns: Columns,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files, oldest first. By default each micro-batch reads all new files."""
    reader = spark.readStream.schema(to_ddl(columns))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parents, unless it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path, or None if it is on HDFS or an object store."""
    scheme, _, local_path = qualify_path(spark, path).partition(":")
    return local_path if scheme == "file" else None


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    file_system, temp_path = _resolve_hadoop_path(spark, f"{path}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    rename(spark, f"{path}.draft", path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a newly written file to its final path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not publish {new_path}")
