"""Writers that update tables atomically.

Data is always staged in a new folder and then published by a small final commit step. Data from
earlier runs is never deleted.
"""
