"""Command-line entry point: ``python -m tillcast {clean,eda,model,all} --config settings.toml``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from tillcast.session import build_session
from tillcast.stages.runner import ALL_STAGES, STAGES, run
from tillcast.stages.settings import Settings


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected stages and print the row counts of their main outputs."""
    parser = argparse.ArgumentParser(
        prog="tillcast", description="Clean, explore and forecast retail sales."
    )
    parser.add_argument("stage", choices=[*STAGES, ALL_STAGES])
    parser.add_argument(
        "--config", required=True, help="settings file in TOML, JSON or YAML"
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    args = parser.parse_args(argv)
    try:
        settings = Settings.load(args.config)
    except (OSError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    run(build_session(args.master), settings, args.stage).show(truncate=False)


if __name__ == "__main__":
    main()
