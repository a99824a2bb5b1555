"""Jobs that incrementally update tables from order streams or file deliveries.

Late data is never dropped, so there are no watermarks. Results depend on each row's position in its export,
not on batch boundaries, arrival order or job restarts.
"""
