"""Comparison of result rows as multisets."""


def rows_equal(actual, expected):
    """Compare row lists as multisets, numbers to six decimals."""

    def norm(v):
        if isinstance(v, float):
            return round(v, 6)
        if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
            return v.replace(tzinfo=None)
        if isinstance(v, list):
            return tuple(norm(x) for x in v)
        return v

    a = sorted((tuple(norm(x) for x in r) for r in actual), key=repr)
    e = sorted((tuple(norm(x) for x in r) for r in expected), key=repr)
    return a == e
