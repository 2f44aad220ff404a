strftime({{utc_day $1}}, '%Y-%m')
