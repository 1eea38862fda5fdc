"""DataFrame operators: filters, running aggregates, joins, windows, late data,
alerts, layout, documents and hierarchies."""
