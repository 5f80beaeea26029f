"""Run a corpus query on a data directory and write the full result to a new Parquet table."""

import argparse
import inspect
from collections.abc import Sequence

from millwright import llm
from millwright.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="millwright.llm", description=__doc__)
    parser.add_argument("name", choices=llm.__all__)
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents, pages, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the result, and for token files or a ledger",
    )
    arguments = parser.parse_args(argv)

    query = getattr(llm, arguments.name)
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    query_kwargs = (
        {"output_dir": f"{arguments.output}/{arguments.name}_files"}
        if accepts_output_dir
        else {}
    )
    query(build_session(), arguments.data, **query_kwargs).write.parquet(
        f"{arguments.output}/{arguments.name}"
    )


if __name__ == "__main__":
    main()
