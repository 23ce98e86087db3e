"""What each spelling of a comparison reports, worked out key by key in plain Python."""

from collections import Counter

from bagdelta.operators.forms import FORMS


def _equal(a, b, policy):
    if policy == "sentinel":
        return all((x or 0) == (y or 0) for x, y in zip(a, b, strict=True))
    return None not in a and None not in b and a == b


def _not_in(value, others):
    """SQL's answer to ``value NOT IN others``, with unknown as False."""
    return not others or value is not None and None not in others and value not in others


def spelled(name, old_rows, new_rows):
    """Rows of spelling ``name`` on two bags of integer keys, whose blank is 0."""
    meaning, via, policy = FORMS[name]
    old, new = Counter(map(tuple, old_rows)), Counter(map(tuple, new_rows))
    out = []
    for key, count in new.items():
        same = {k: n for k, n in old.items() if _equal(key, k, policy)}
        blank = policy == "sentinel" and not any(key)
        row = (key, count) if meaning == "changed_counts" else (key,)
        if meaning == "surplus":
            lone = {k: n for k, n in same.items() if not any(v is not None for v in k)}
            if via == "union":
                values = set() if same else {count}
                values |= {count for n in lone.values() if n != count}
                values |= {count - old[key]} if None not in key and 0 < old[key] < count else set()
                out += [(*key, v) for v in values]
            else:
                out += [(*key, count - n if n < count else count) for k, n in same.items() if n < count or k in lone and n != count]
                out += [] if same else [(*key, count)]
            continue
        if meaning == "changed_counts":
            same = {k: n for k, n in same.items() if n == count}
        if via == "except":
            new_here = key not in old or meaning == "changed_counts" and old[key] != count
        elif via == "not_in":
            tests = [_not_in(v, [k[i] for k in old]) for i, v in enumerate(key)]
            new_here = any([*tests, _not_in(count, list(old.values()))]) if meaning == "changed_counts" else all(tests)
        else:
            new_here = not same and not (blank and via != "not_exists")
        if new_here:
            out.append(key if len(row) == 1 else (*key, count))
    return out
