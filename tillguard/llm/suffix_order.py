"""Deep-shallow sorting of byte strings: multikey quicksort orders them by
their first bytes, and blind tries order the groups that still agree."""

from __future__ import annotations

SHALLOW = 6


def common_prefix(a: bytes, b: bytes) -> int:
    """Number of leading bytes that two strings share."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    apart = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (apart.bit_length() + 7) // 8


def _byte(s: bytes, depth: int) -> int:
    return s[depth] if depth < len(s) else -1


def deep_shallow_order(strings: list[bytes], shallow: int = SHALLOW) -> tuple[list[int], list[int]]:
    """The sorted order of ``strings`` and, for each in that order, the length of
    the prefix it shares with the one before (0 for the first). Equal strings
    stand together and share their whole length."""
    order: list[int] = []
    shared: list[int] = []
    work = [(list(range(len(strings))), 0, 0)]  # members, agreed depth, prefix shared with what stands before
    while work:
        members, depth, before = work.pop()
        if len(members) == 1:
            order.append(members[0])
            shared.append(before)
            continue
        if depth >= shallow:
            _blind_trie(strings, members, order, shared, before)
            continue
        pivot = _byte(strings[members[len(members) // 2]], depth)
        parts: tuple[list[int], list[int], list[int]] = ([], [], [])
        for m in members:
            c = _byte(strings[m], depth)
            parts[(c >= pivot) + (c > pivot)].append(m)
        jobs = []
        for part, members in enumerate(parts):
            if not members:
                continue
            lead = before if not jobs else depth
            if part == 1 and pivot < 0:
                for m in reversed(members[1:]):
                    jobs.append(([m], depth, depth))
                jobs.append((members[:1], depth, lead))
                jobs[-len(members):] = jobs[-len(members):][::-1]
            else:
                jobs.append((members, depth + (part == 1), lead))
        work.extend(reversed(jobs))
    return order, shared


def _blind_trie(strings: list[bytes], members: list[int], order: list[int], shared: list[int], before: int) -> None:
    """Append the order of ``members``. Inner nodes hold only the depth at which
    their strings part; a new string goes down without comparing, is compared
    once with the leaf it meets, and is put in where they differ."""
    root: list | int = members[0]  # a leaf is a string's number, a node is [depth, {byte: child}]
    equal: dict[int, list[int]] = {}
    for m in members[1:]:
        s, at = strings[m], root
        while isinstance(at, list):
            at = at[1].get(_byte(s, at[0])) if _byte(s, at[0]) in at[1] else next(iter(at[1].values()))
        leaf = strings[at]
        depth = common_prefix(s, leaf)
        if depth == len(s) == len(leaf):
            equal.setdefault(at, []).append(m)
            continue
        parent, at = None, root
        while isinstance(at, list) and at[0] < depth:
            parent, at = at, at[1][_byte(s, at[0])]
        if isinstance(at, list) and at[0] == depth:
            at[1][_byte(s, depth)] = m
            continue
        node = [depth, {_byte(leaf, depth): at, _byte(s, depth): m}]
        if parent is None:
            root = node
        else:
            parent[1][_byte(s, parent[0])] = node
    todo: list[tuple[list | int, int]] = [(root, before)]
    while todo:
        at, lead = todo.pop()
        if isinstance(at, list):
            below = [at[1][c] for c in sorted(at[1])]
            todo.extend((x, at[0]) for x in reversed(below[1:]))
            todo.append((below[0], lead))
        else:
            order.append(at)
            shared.append(lead)
            for m in equal.get(at, ()):
                order.append(m)
                shared.append(len(strings[m]))
