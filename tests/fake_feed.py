"""A stand-in transport for the rate feed, serving made-up responses without a server.

The first call for each chunk answers 503 (a transient error), the next one 200 with a JSON
array for the requested dates. Rates are invented for the test.
"""

import json

_seen = set()
_calls = []


def respond(url, params, timeout):
    key = (params["from"], params["to"])
    if key not in _seen:
        _seen.add(key)
        return 503, "busy"
    recs = [
        {"date": params["from"], "base": params["base"], "quote": q, "rate": 1.5}
        for q in params["quotes"].split(",")
    ]
    return 200, json.dumps(recs)


def refuse(url, params, timeout):
    return 404, "no such feed"
