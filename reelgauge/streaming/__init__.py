"""Result tables maintained incrementally by Structured Streaming.

Late data is never dropped, and results are independent of batch size, arrival order and the
number of restarts.
"""
