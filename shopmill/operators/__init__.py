"""DataFrame transformations.

Most take a ``shop``, which is any mapping of table name to DataFrame. Reports return a DataFrame;
operators that modify tables return a ``Change`` for the caller to write.
"""
