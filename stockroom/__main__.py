"""Run one job from the command line.

    python -m stockroom <job> <folder> [--name value ...] [--show N | --out PATH]

Values are passed as strings, except integers, which are converted.  With ``--out``
the result is written as Parquet to a new folder; otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from stockroom import jobs


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stockroom")
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    known, rest = parser.parse_known_args(argv)
    params = {rest[i].lstrip("-").replace("-", "_"): _value(rest[i + 1]) for i in range(0, len(rest) - 1, 2)}
    spark = (
        SparkSession.builder.appName(f"stockroom-{known.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = getattr(jobs, known.job)(spark, known.folder, **params)
    if known.out:
        result.write.mode("errorifexists").parquet(known.out)
    else:
        result.show(known.show, truncate=False)


if __name__ == "__main__":
    main()
