"""Command-line interface: ``python -m bookvalue <job> --option value ...``.

Options are generated from each job's function signature, so the two stay in sync. A parameter
annotated with a settings dataclass expands to one option per field.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass
from datetime import date
from typing import get_args, get_origin

from bookvalue.plans import (
    campaign,
    chains,
    dashboard,
    deliveries,
    evaluation,
    from_files,
    ingest,
    offers,
    training,
    valuation,
)
from bookvalue.queries.catalog import export_query
from bookvalue.session import build_session
from bookvalue.streaming import accounts, cross_sell

JOBS = (
    chains.run_retention,
    valuation.enrich_accounts,
    valuation.score_churn,
    valuation.audit_predictions,
    valuation.build_book,
    from_files.value_scorer_output,
    dashboard.refresh_dashboard,
    dashboard.explore_book,
    dashboard.build_facet_lookup,
    dashboard.assign_quadrants,
    chains.run_cross_sell,
    from_files.recommend_from_files,
    campaign.profile_campaign,
    campaign.build_modelling_table,
    campaign.encode_features,
    training.train_and_score,
    training.evaluate_on_holdout,
    training.train_models,
    training.score_contacts,
    training.explain_offers,
    evaluation.evaluate_scores,
    evaluation.recalibrate_scores,
    offers.recommend_offers,
    offers.search_targets,
    offers.write_call_lists,
    offers.write_report,
    ingest.ingest_campaign_files,
    ingest.ingest_prediction_files,
    deliveries.load_contacts,
    deliveries.update_book,
    deliveries.update_offers,
    accounts.value_updates,
    accounts.track_portfolio,
    accounts.raise_retention_alerts,
    cross_sell.refresh_offers,
    cross_sell.track_uptake,
    cross_sell.score_arrivals,
    export_query,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bookvalue", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("bookvalue").setLevel(logging.INFO)
    job = options["job"]
    job_kwargs = _build_arguments(job, options)
    job(build_session(f"bookvalue {_to_kebab_case(job.__name__)}"), **job_kwargs)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _get_parameters(target: Callable) -> list[inspect.Parameter]:
    return [
        p for p in inspect.signature(target).parameters.values() if p.name != "spark"
    ]


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for parameter in _get_parameters(target):
        annotation = parameter.annotation
        flag = f"--{_to_kebab_case(parameter.name)}"
        if is_dataclass(annotation):
            _add_options(parser, annotation)
        elif annotation is bool:
            parser.add_argument(flag, action="store_true")
        else:
            # Both ``X | None`` and ``Sequence[X]`` take values of type X.
            value_type = (get_args(annotation) or (annotation,))[0]
            required = parameter.default is parameter.empty
            parser.add_argument(
                flag,
                type=date.fromisoformat if value_type is date else value_type,
                nargs="+" if get_origin(annotation) is Sequence else None,
                required=required,
                default=None if required else parameter.default,
                help=None if required else "default: %(default)s",
            )


def _build_arguments(target: Callable, options: dict) -> dict:
    return {
        p.name: (
            p.annotation(**_build_arguments(p.annotation, options))
            if is_dataclass(p.annotation)
            else options[p.name]
        )
        for p in _get_parameters(target)
    }
