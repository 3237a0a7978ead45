"""Registry of predefined queries, keyed by name."""

import inspect

from ordermart.queries import (
    loads,
    predictions,
    quality,
    raw_events,
    records,
    reports,
    streams,
    summaries,
)

QUERIES = {
    name: function
    for module in (
        raw_events,
        records,
        loads,
        summaries,
        quality,
        reports,
        predictions,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_") and "data_dir" in inspect.signature(function).parameters
}
