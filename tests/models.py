"""The library's rules as plain loops over a few rows, to compare the distributed versions with."""


def sync(table, updates, deletes, null_safe=False):
    """Rows of two key fields and any values after one batch, and the inserted, updated and deleted counts."""
    last = {row[:2]: row for row in updates if None not in row[:2]}
    known = {row[:2] for row in table if None not in row[:2]}
    doomed = {row[:2] for row in deletes if None not in row[:2]}

    def differs(old, new):
        return any(
            a != b and (null_safe or None not in (a, b))
            for a, b in zip(old, new, strict=True)
        )

    overwritten = [differs(row, last.get(row[:2], row)) for row in table]
    inserted = [row for row in updates if row[:2] not in known]
    merged = [
        last[row[:2]] if hit else row
        for row, hit in zip(table, overwritten, strict=True)
    ] + inserted
    kept = [row for row in merged if row[:2] not in doomed]
    return kept, (len(inserted), sum(overwritten), len(merged) - len(kept))


def sync_changes(table, changes, null_safe=False):
    """``sync`` for rows of ``support.CHANGES``."""
    updates, deletes = (
        [row[4:] for row in sorted(changes) if row[2] == kind]
        for kind in ("Update", "Delete")
    )
    return sync(table, updates, deletes, null_safe)


def replay(table, changes):
    """The table after syncing night by night, and the ledger of those syncs."""
    ledger = []
    for night in sorted({row[1] for row in changes}):
        before = len(table)
        table, counts = sync_changes(table, [row for row in changes if row[1] == night])
        ledger.append((night, before, *counts, len(table)))
    return table, ledger


def fields(record, separator):
    """A record's field texts, or None if its quotes are broken."""
    found, rest = [], record + separator
    while rest:
        if rest[0] != '"':
            text, _, rest = rest.partition(separator)
        else:
            text, end = "", 1
            while end < len(rest) and (rest[end] != '"' or rest[end : end + 2] == '""'):
                text = text + rest[end]
                end = end + (2 if rest[end] == '"' else 1)
            if rest[end : end + 2] != '"' + separator:
                return None
            rest = rest[end + 2 :]
        found.append(text or None)
    return found


def records(text, separator):
    """A file's records, read character by character."""
    found, record, state = [], "", "start"
    for character in text:
        if character == "\n" and state != "quoted":
            found = [*found, record]
            record = ""
            state = "start"
            continue
        record += character
        if state == "quoted":
            state = "closed" if character == '"' else "quoted"
        elif character == '"' and state in ("start", "closed"):
            state = "quoted"
        else:
            state = "start" if character == separator else "bare"
    return [*found, record.removesuffix("\n")] if record else found
