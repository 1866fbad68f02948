"""Land, clean and analyse monthly files of ride-hailing trips with PySpark.

``operators``, ``network`` and ``models`` contain DataFrame transformations. ``jobs`` and
``streaming`` publish their results to the directories defined in ``sources``. ``plans`` combines
these into predefined reports over a directory of input tables.
"""

__version__ = "0.1.0"
