"""DataFrame-to-DataFrame transformations.

``ordering``, ``selection``, ``running``, ``ranking``, ``tiling``, ``joins``, ``sampling`` and ``components``
work on any table. The other modules build the prescriber analyses on top of them.
"""
