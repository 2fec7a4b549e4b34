"""Apply one corpus operator to a directory of input tables and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from statloom.llm import queries
from statloom.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m statloom.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES, metavar="NAME", help="%(choices)s")
    parser.add_argument(
        "--data", required=True, metavar="PATH", help="the folder of input tables"
    )
    parser.add_argument("--output", required=True, metavar="PATH", help="a new folder")
    options = parser.parse_args(argv)
    QUERIES[options.name](build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
