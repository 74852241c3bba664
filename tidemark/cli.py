"""The command line: ``tidemark <job> ...``, or ``python -m tidemark <job> ...``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence

from tidemark.models.learners import Budget
from tidemark.models.selection import IMPORTANCE_THRESHOLD
from tidemark.operators.features import Engineering
from tidemark.operators.matrix_indicators import DEFAULT_LOOKBACKS, LookBacks
from tidemark.plans.datasets import Options
from tidemark.plans.exploration import explore
from tidemark.plans.file_forecasts import expand, forecast, rescore
from tidemark.plans.following import LIVE_TABLES, follow
from tidemark.plans.ingestion import ingest
from tidemark.plans.preparation import prepare
from tidemark.plans.scoring import score
from tidemark.plans.training import train
from tidemark.queries.catalog import QUERIES, query
from tidemark.session import build_session

_CHOICES = {"table": LIVE_TABLES, "name": QUERIES}
_LEAKAGE_FLAGS = {
    "forward_only": "fill gaps from the past alone, and train only on days with their own label",
    "warm_start": "let test features continue from the training days",
    "past_only": "blend the stack on folds that train on earlier dates alone",
}


def main(arguments: Sequence[str] | None = None) -> None:
    given = vars(_build_parser().parse_args(arguments))
    job = given.pop("job")
    if budget := _pop_options(given, "trials", "most_trees"):
        given["budget"] = Budget.of(**budget)
    look_backs = LookBacks(**_pop_options(given, *vars(DEFAULT_LOOKBACKS)))
    if job is prepare:
        forward_only, warm_start, past_only = (
            given.pop(name) or given["leak_free"] for name in _LEAKAGE_FLAGS
        )
        given["options"] = Options(
            Engineering(look_backs, not forward_only), warm_start, past_only
        )
        del given["leak_free"]
    elif job in (expand, forecast):
        given["look_backs"] = look_backs
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tidemark").setLevel(logging.INFO)
    job(build_session(f"tidemark-{job.__name__}"), **given)


def _pop_options(given: dict, *names: str) -> dict:
    """Take some options out of the parsed ones, and return those of them that were set."""
    return {
        name: value for name in names if (value := given.pop(name, None)) is not None
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidemark",
        description="Features, diagnostics and forecasts of time series.",
    )
    jobs = parser.add_subparsers(title="jobs", required=True)

    def add(job: Callable, *names: str) -> argparse.ArgumentParser:
        summary = _summary(job)
        command = jobs.add_parser(
            job.__name__,
            help=summary,
            description=summary,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(job=job)
        for name in names:
            command.add_argument(name, choices=_CHOICES.get(name), metavar=name)
        return command

    def add_budget(command: argparse.ArgumentParser) -> None:
        command.add_argument(
            "--trials",
            type=int,
            help=f"trials per learner; the full budget has {Budget.trials}",
        )
        command.add_argument(
            "--most-trees",
            type=int,
            help="shrink the models so that none has more trees",
        )

    def add_look_backs(command: argparse.ArgumentParser) -> None:
        for name, sizes in vars(DEFAULT_LOOKBACKS).items():
            command.add_argument(
                f"--{name}",
                type=int,
                nargs="*",
                metavar="ROWS",
                help=f"instead of {sizes}",
            )

    add(ingest, "inbox", "output_folder")
    add(explore, "input_folder", "output_folder")
    preparation = add(prepare, "input_folder", "output_folder")
    preparation.add_argument(
        "--threshold",
        type=float,
        default=IMPORTANCE_THRESHOLD,
        help="importance to exceed",
    )
    add_look_backs(preparation)
    for name, effect in _LEAKAGE_FLAGS.items():
        preparation.add_argument(
            f"--{name.replace('_', '-')}", action="store_true", help=effect
        )
    preparation.add_argument(
        "--leak-free", action="store_true", help="all three of the above"
    )
    training = add(train, "prepared_folder", "output_folder", "model_id")
    add_budget(training)
    training.add_argument(
        "--reuse-study",
        action="store_true",
        help="skip the search if its results are saved",
    )
    training.add_argument(
        "--adaptive",
        action="store_true",
        help="learn from earlier trials and stop weak ones",
    )
    training.add_argument(
        "--past-only", action="store_true", help=_LEAKAGE_FLAGS["past_only"]
    )
    scoring = add(
        score, "inbox", "prepared_folder", "model_folder", "output_folder", "model_id"
    )
    scoring.add_argument(
        "--history-folder", help="the training days from which features continue"
    )
    add_look_backs(add(expand, "inbox", "output_folder"))
    forecasting = add(forecast, "inbox", "output_folder", "model_id")
    add_look_backs(forecasting)
    add_budget(forecasting)
    add(rescore, "inbox", "model_folder", "output_folder", "model_id")
    following = add(follow, "table", "inbox", "output_folder")
    following.add_argument(
        "--every",
        help='keep running, and look for new files this often, such as "1 minute"',
    )
    following.epilog = _format_choices("tables", LIVE_TABLES)
    querying = add(query, "name", "input_folder", "output_folder")
    add_budget(querying)
    querying.epilog = _format_choices("queries", QUERIES)
    return parser


def _format_choices(title: str, choices: Mapping[str, Callable]) -> str:
    return "\n".join(
        [
            f"{title}:",
            *[f"  {name}: {_summary(choice)}" for name, choice in choices.items()],
        ]
    )


def _summary(documented: Callable) -> str:
    return inspect.getdoc(documented).splitlines()[0]
