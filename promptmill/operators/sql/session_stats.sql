FROM sessions
