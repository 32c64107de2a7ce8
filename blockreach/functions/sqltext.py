"""Helpers for building Spark SQL expression strings.

The geometry formulas have hundreds of terms. A SQL string reaches the JVM in one call, whereas the
Column API would make several calls per term every time a plan is built.
"""

from __future__ import annotations


def double(value: float) -> str:
    """Format a double literal. Spark would parse a bare ``0.5`` as a decimal."""
    return f"({float(value)!r}D)"


def square(term: str) -> str:
    """Square a term by multiplication, since Spark's ``pow`` is a slow library call even for an exponent of 2."""
    return f"(({term}) * ({term}))"


def total(values: str) -> str:
    """Build an expression that sums an array of doubles."""
    return f"aggregate({values}, 0D, (so_far, value) -> so_far + value)"


def let(body: str, **bindings: str) -> str:
    """Build an expression that evaluates each binding once, in order, and exposes it to ``body`` by name.

    Spark does not eliminate common subexpressions inside lambda functions, so they are bound explicitly.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def struct(**fields: str) -> str:
    """Build a ``named_struct`` expression from the given fields."""
    return "named_struct({})".format(
        ", ".join(f"'{name}', {value}" for name, value in fields.items())
    )


def quoted(name: str) -> str:
    """Backtick-quote a column name so that dots and spaces are safe in SQL and ``col``."""
    return "`{}`".format(name.replace("`", "``"))
