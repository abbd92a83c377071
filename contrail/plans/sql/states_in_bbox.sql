SELECT * FROM live_states
