"""Reports for analysts. Each takes a session and the folder that holds the portal's tables.

They share these terms:

record
    One event at the log collector, counted once however often it was delivered. It is *private* if it has no broker
    mark, and a *visitor's* if it also has a ``user_id``.
search
    One combination of the search fields, whoever made it. It is *clean* if it is neither empty nor a broker's.
dated
    Having a ``date`` that is exactly a real ``YYYY-MM-DD HH:MM:SS``. All times are UTC.
country
    The name of the root above a place, and null for a place that reaches none.

Calling a report already runs its iterative steps, whose tables stay in the shared folder for the result to read.
"""
