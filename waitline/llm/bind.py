"""SQL text that names an intermediate value, so that Spark computes it once.

A column used several times by later expressions may be copied into each of
them, even into a lambda that runs for every element of an array. A value bound
here is an argument of a lambda and can't be copied.
"""


def bind(name: str, value: str, body: str) -> str:
    """``body`` with ``name`` standing for the value of ``value``."""
    return f"transform(array({value}), {name} -> {body})[0]"
