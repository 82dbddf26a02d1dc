"""Jobs that apply the operators, models and services to the farm's tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take an
``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.

Jobs that can be expressed in plain SQL have a ``<job>.sql`` file alongside them, in DuckDB's
dialect. It is the reference implementation that the tests compare the job against.
"""

from importlib import resources


def load_job_sql() -> dict[str, str]:
    """Load the reference SQL of every job that has it, keyed by job name."""
    subpackages = (
        package for package in resources.files(__name__).iterdir() if package.is_dir()
    )
    sql_files = (
        file
        for package in subpackages
        for file in package.iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8") for file in sql_files
    }
