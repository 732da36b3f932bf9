"""DuckDB SQL stating the expected result of jobs, used to test them.

Each `<job>.sql` file holds the job's final common table expressions and SELECT; it is
prefixed with the shared definitions of `accepted_baskets.sql`. A first line
`-- train_filter: <condition>` restricts the lines the models are trained on (all
accepted lines by default). The statements read the
tables order_product_lookup, order_stats and product_meta_lookup, and score pairs densely
(catalogue x catalogue), independently of the sparse Spark plans.
"""

from __future__ import annotations

from importlib import resources

SHARED = "accepted_baskets"


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


# Month starts of the expanding-window backtest: six folds, each ending where the next starts.
MONTHLY_FOLD_STARTS = ("2025-12-01", "2026-01-01", "2026-02-01", "2026-03-01", "2026-04-01", "2026-05-01", "2026-06-01")

# Jobs whose statement is one block per fold, with {fold_start} and {fold_end} filled in.
FOLDED = {"monthly_backtest": MONTHLY_FOLD_STARTS}


def _single(body: str) -> str:
    train_filter = "TRUE"
    first, _, rest = body.partition("\n")
    if first.startswith("-- train_filter:"):
        train_filter = first.split(":", 1)[1].strip()
        body = rest
    shared = _read(SHARED).rstrip().replace("{train_filter}", train_filter)
    return "WITH " + shared + ",\n" + body


def statement(name: str) -> str:
    """The complete SQL statement of job `name`."""
    body = _read(name)
    if name not in FOLDED:
        return _single(body)
    starts = FOLDED[name]
    blocks = [
        "SELECT * FROM (" + _single(body.replace("{fold_start}", a).replace("{fold_end}", b)) + ")"
        for a, b in zip(starts[:-1], starts[1:])
    ]
    return "\nUNION ALL\n".join(blocks)


def names() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql") and p.name[:-4] != SHARED
    )


def all_statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}
