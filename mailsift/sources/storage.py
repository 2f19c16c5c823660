"""File utilities for any Hadoop-compatible file system that Spark can access."""

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def find_first_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the first path matching the glob `pattern`, or None if there is no match."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path)
    return matches[0].getPath().toString() if matches else None


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a single file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def reserve_output_path(spark: SparkSession, output_dir: str, name: str) -> str:
    """Reserve and return the path for output `name`, which a job may write and a rerun may overwrite.

    A marker file identifies the path as job output. An existing path without a marker may hold user
    data, including the job's own input, so it raises FileExistsError instead of being overwritten.
    """
    path = f"{output_dir}/{name}"
    marker = f"{output_dir}/_mailsift/{name}"
    if not exists(spark, marker):
        if exists(spark, path):
            raise FileExistsError(
                f"{path} exists and is not the output of an earlier run; choose another folder"
            )
        write_text(spark, marker, "")
    return path


def reserve_output_dir(spark: SparkSession, output_dir: str, job: str) -> None:
    """Reserve `output_dir` for one job type, so that outputs from different jobs are never mixed."""
    owners = list_names(spark, f"{output_dir}/_mailsift/job")
    if not owners:
        write_text(spark, f"{output_dir}/_mailsift/job/{job}", "")
    elif owners != [job]:
        raise FileExistsError(
            f"{output_dir} holds the output of the job {owners[0]!r}; choose another folder"
        )
