"""The jobs themselves: trip reports, feed and quality reports, loads and the lake."""
