"""Run one job from the command line.

    python -m strata <job> <warehouse folder> [name=value ...] [--show N] [--out PATH]

Parameters are passed to the job as text (dates and times as
``yyyy-MM-dd`` and ``yyyy-MM-dd HH:mm:ss``, UTC); whole numbers and
true/false are converted.  With ``--out`` the
result is written as Parquet; otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse

from strata import build_session
from strata.plans import find_job


def _value(text: str):
    """Whole numbers and true/false become int and bool; everything else stays text."""
    if text.lstrip("-").isdigit():
        return int(text)
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m strata")
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("params", nargs="*", help="name=value")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    args = parser.parse_args(argv)
    params = {k: _value(v) for k, v in (p.split("=", 1) for p in args.params)}
    spark = build_session(args.master)
    result = find_job(args.job)(spark, args.folder, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
