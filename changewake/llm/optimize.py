"""Limited-memory BFGS (L-BFGS) optimizer for small models fitted on bounded samples."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimize(
    objective: Objective,
    initial_params: np.ndarray,
    steps: int,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimize ``objective``, which returns ``(value, gradient)``, in up to ``steps`` iterations."""
    params, (value, gradient) = initial_params, objective(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(steps):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(30):
            new_value, new_gradient = objective(params + step)
            if new_value <= value + 1e-4 * (gradient @ step):
                break
            step /= 2
        else:
            break
        if step @ (grad_diff := new_gradient - gradient) > 0:
            history.append((step, grad_diff))
        improvement = value - new_value
        params = params + step
        value = new_value
        gradient = new_gradient
        if improvement <= tolerance * abs(value):
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        result *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        result += step * (alphas.pop() - grad_diff @ result / (step @ grad_diff))
    return result
