"""Query registry that maps names to the public functions of the query modules."""

import inspect

from presslake.queries import (
    archive,
    collection,
    dashboard,
    discovery,
    lake,
    models,
    monitoring,
    pages,
    streams,
    texts,
    warehouse,
)

_QUERY_MODULES = (
    discovery,
    pages,
    texts,
    collection,
    streams,
    lake,
    warehouse,
    dashboard,
    archive,
    models,
    monitoring,
)

QUERIES = {
    name: query
    for module in _QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
