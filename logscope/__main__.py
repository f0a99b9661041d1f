"""Run one job from the command line.

    python -m logscope JOB DATA_DIR [--set NAME=VALUE ...] [--output PATH] [--show N]

DATA_DIR is a folder of ``<table>.parquet`` inputs.  ``--set`` passes one of
the job's own parameters, such as ``db_url`` or ``out_dir``.  The result is printed
(``--show`` rows) and, with ``--output``, written as Parquet.  Use
``python -m logscope --list`` for the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logscope.plans import ads, geo, quality, text
from logscope.session import build_session


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Batch jobs by name; each takes a session and a folder of input tables."""
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in (ads, geo, quality, text):
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params[:2]]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names == ["spark", "data_dir"] and rest_optional:
                found[name] = fn
    return dict(sorted(found.items()))


def job_settings(job: Callable[..., DataFrame], given: list[str]) -> dict[str, str | int]:
    """Parameters of ``job`` from NAME=VALUE texts; those with a whole-number default become one."""
    optional = dict(list(inspect.signature(job).parameters.items())[2:])
    settings: dict[str, str | int] = {}
    for item in given:
        name, equals, value = item.partition("=")
        if name not in optional or not equals:
            raise ValueError(f"{item!r} is not NAME=VALUE with a name among {', '.join(optional) or 'none'}")
        settings[name] = int(value) if isinstance(optional[name].default, int) else value
    return settings


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m logscope", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(available))
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; see --list")
    job = available[args.job]
    try:
        settings = job_settings(job, args.set)
    except ValueError as wrong:
        parser.error(str(wrong))
    result = job(build_session(), args.data_dir, **settings)
    if args.output:
        result.write.parquet(args.output)
    result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
