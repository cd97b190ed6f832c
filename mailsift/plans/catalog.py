"""Registry of all predefined queries, keyed by name."""

import inspect

from mailsift.plans import (
    cleaning,
    datasets,
    evaluation,
    features,
    ingestion,
    leaderboards,
    profiling,
    scoring,
    streams,
    training,
)

TOPICS = (
    ingestion,
    cleaning,
    datasets,
    profiling,
    features,
    training,
    scoring,
    evaluation,
    leaderboards,
    streams,
)

QUERIES = {
    name: query
    for topic in TOPICS
    for name, query in vars(topic).items()
    if inspect.isfunction(query)
    and query.__module__ == topic.__name__
    and not name.startswith("_")
}
