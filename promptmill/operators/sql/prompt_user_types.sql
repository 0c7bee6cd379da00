SELECT prompt_id, user_id, user_type, is_power_user, is_regular_user FROM in_context
