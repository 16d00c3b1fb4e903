"""DataFrame -> DataFrame operators of the recommender, navigation and bandit engines."""
