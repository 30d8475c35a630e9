"""Calendar business logic as DataFrame transformations. Nothing here writes to the data lake."""
