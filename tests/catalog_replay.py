"""Sequential replay of catalog change requests, one request at a time, for tests only.

It walks the requests one by one in plain Python, exactly as the rules read,
so the distributed replay can be checked against it on small tables.
"""

from __future__ import annotations


def replay(datasets: list[dict], changes: list[dict]) -> dict[str, dict]:
    rows = {d["id"]: dict(d) for d in datasets}
    seen = set()
    reqs = []
    for c in changes:
        if c["change_id"] in seen:
            continue
        seen.add(c["change_id"])
        reqs.append(c)
    reqs.sort(key=lambda c: (c["requested_at"], c["change_id"]))
    for c in reqs:
        action = (c["action"] or "").lower()
        key = c["dataset_id"]
        if action == "insert":
            for other in [k for k, r in rows.items() if k == key or (c["name"] is not None and r["name"] == c["name"])]:
                del rows[other]
            rows[key] = {
                "id": key, "name": c["name"], "filename": c["filename"], "file_size_mb": c["file_size_mb"],
                "rows": c["rows"], "columns": None, "upload_date": c["requested_at"], "uploaded_by": c["requested_by"],
                "description": c["description"], "tags": c["tags"], "is_public": c["is_public"], "access_level": c["access_level"],
            }
        elif action == "update":
            r = rows.get(key)
            if r is not None and r["uploaded_by"] == c["requested_by"]:
                for f in ("name", "description", "is_public", "access_level", "tags"):
                    if c[f] is not None:
                        r[f] = c[f]
        elif action == "delete":
            r = rows.get(key)
            if r is not None and r["uploaded_by"] == c["requested_by"]:
                del rows[key]
    return rows
