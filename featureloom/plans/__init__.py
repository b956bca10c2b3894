"""Feature store logic, expressed as DataFrame transformations.

Plans never modify a store. Some eagerly run small Spark jobs during construction to find an anchor time
or detect hot keys, or write an intermediate result to scratch storage.
"""
