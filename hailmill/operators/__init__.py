"""DataFrame transformations.

Most are lazy. The few that reuse an intermediate result write it to scratch space when called.

Parameters named ``raw`` take uncleaned trips and those named ``trips`` take the output of
``cleaning.clean_trips``. Both include ``year`` and ``month``, which identify a row's source file.
"""
