"""DataFrame -> DataFrame transformations and analyses of request logs.

Most analyses take the ``access_records`` frame: one row per request-log
line with its share ``container`` and the file's ``blob_path``.
"""
