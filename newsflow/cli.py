"""Command-line interface: ``python -m newsflow JOB --data DIR --out DIR [--settings FILE] [--set NAME=VALUE]``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from typing import Any

from newsflow import plans, streaming
from newsflow.session import build_session
from newsflow.sources.tables import save_table

JOBS: dict[str, Callable] = {
    name: getattr(package, name)
    for package in (plans, streaming)
    for name in package.__all__
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run the selected job. If it does not write its own output, save its result under the job name."""
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    settings = (
        json.loads(Path(args.settings).read_text(encoding="utf-8"))
        if args.settings
        else {}
    )
    try:
        job_kwargs = build_job_kwargs(job, settings | dict(args.set))
    except (TypeError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("newsflow").setLevel(logging.INFO)
    spark = build_session(args.master)
    if "out_dir" in inspect.signature(job).parameters:
        result = job(spark, args.data, args.out, **job_kwargs)
    else:
        result = save_table(
            job(spark, args.data, **job_kwargs), f"{args.out}/{args.job}"
        )
    if args.show:
        result.show(args.show)


def build_job_kwargs(job: Callable, settings: Mapping[str, Any]) -> dict[str, Any]:
    """Build a job's keyword arguments from ``settings``.

    Set a field of a dataclass option with ``{"window": {"horizon_days": 10}}`` or ``{"window.horizon_days": 10}``.
    """
    parameters = inspect.signature(job).parameters.values()
    kwargs = {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }
    for key, value in settings.items():
        name, _, field = key.partition(".")
        is_nested = dataclasses.is_dataclass(kwargs.get(name))
        if name not in kwargs or (field and not is_nested):
            raise ValueError(
                f"{job.__name__} has no option {key!r}; it has: {', '.join(kwargs) or 'none'}"
            )
        kwargs[name] = (
            dataclasses.replace(kwargs[name], **({field: value} if field else value))
            if is_nested
            else value
        )
    if missing := [
        name for name, value in kwargs.items() if value is inspect.Parameter.empty
    ]:
        raise ValueError(f"{job.__name__} needs a value for: {', '.join(missing)}")
    return kwargs


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="newsflow",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--out", required=True, help="folder in which the job's tables are written"
    )
    parser.add_argument("--settings", help="JSON file of options")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_assignment,
        metavar="NAME=VALUE",
        help="one option; JSON or text",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="ROWS",
        help="print this many rows of the result",
    )
    return parser


def _assignment(text: str) -> tuple[str, Any]:
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
