"""Bounded Levenshtein distance using a banded bit-parallel algorithm (Hyyrö 2003)."""


def _common_prefix_length(a: str, b: str) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
        )
    return low


def bounded_edit_distance(a: str, b: str, max_distance: int) -> int | None:
    """Return the Levenshtein distance between ``a`` and ``b``, or None if it exceeds ``max_distance``.

    Runtime is proportional to the length remaining after stripping the common prefix and suffix.
    """
    for _ in ("front", "back"):
        prefix_length = _common_prefix_length(a, b)
        a = a[prefix_length:][::-1]
        b = b[prefix_length:][::-1]
    longer, shorter = (a, b) if len(a) >= len(b) else (b, a)
    distance = len(longer) - len(shorter)
    if distance > max_distance:
        return None
    # In column j, bit i represents row j + i - max_distance. The distance is tracked along the last cell's diagonal.
    # vp/vn and hp/hn mark positive/negative vertical and horizontal deltas, and d0 marks zero diagonal deltas.
    band_mask = (1 << (2 * max_distance + 1)) - 1
    diagonal_bit = 1 << (max_distance + distance)
    vp = band_mask >> max_distance << max_distance
    vn = 0
    for column, character in enumerate(shorter):
        match_mask = 0
        row = longer.find(
            character, max(column - max_distance, 0), column + max_distance + 1
        )
        while row >= 0:
            match_mask |= 1 << (row - column + max_distance)
            row = longer.find(character, row + 1, column + max_distance + 1)
        d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
        distance += not d0 & diagonal_bit
        if distance > max_distance:
            return None
        hp, hn = vn | ~(d0 | vp), d0 & vp
        vp = (hn | ~((d0 >> 1) | hp)) & band_mask
        vn = (d0 >> 1) & hp
    return distance
