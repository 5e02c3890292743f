SELECT * FROM testing_episodes
